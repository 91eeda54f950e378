from riskmill.cli import main

main()
