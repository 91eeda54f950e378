"""A scoring model: its inputs and an additive tree ensemble, both represented as small tables.

Scoring compiles the trees into a single Spark expression, with no joins, shuffles or Python on the executors.
It works the same way for models trained here and for imported models.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.feeds import LOAN_KEY
from riskmill.functions.sql import double_literal
from riskmill.models.inputs import ModelInput
from riskmill.operators.features import feature_columns

NO_CHILD = -1
PREDICTION_SCHEMA = "customer_id string, loan_start_date date, snapshot_date date, prediction_score double, model_version string"


@dataclass(frozen=True)
class TreeNode:
    """A decision tree node. Node 0 is the root of its tree.

    A split sends a row left if its input is strictly below ``node_value``. A null input, or one that the model does
    not define, follows ``null_goes_left``. A leaf has no children, and its ``node_value`` is added to the log-odds.
    """

    tree_no: int
    node_no: int
    node_value: float
    left_no: int = NO_CHILD
    right_no: int = NO_CHILD
    input_no: int = 0
    null_goes_left: bool = False


@dataclass(frozen=True)
class Model:
    """The version, fitted inputs and tree nodes required for scoring."""

    version: str | None
    inputs: Sequence[ModelInput]
    nodes: Sequence[TreeNode]

    def add_score(
        self, features: DataFrame, output_col: str = "prediction_score"
    ) -> DataFrame:
        """Add the probability of default. Features not used in any split are pruned from the plan."""
        split_input_nos = {
            node.input_no for node in self.nodes if node.left_no != NO_CHILD
        }
        available_columns = set(feature_columns(features))
        used_inputs = [inp for inp in self.inputs if inp.input_no in split_input_nos]
        columns = {
            inp.input_no: f"model_input_{position}"
            for position, inp in enumerate(used_inputs)
        }
        # Wrap the score in a generator (explode) so the optimizer cannot inline the trees into a downstream filter.
        # Inlining would score every row twice and make constraint inference exponential in the number of inputs.
        score = F.expr(f"explode(array(1 / (1 + exp(-{self._log_odds(columns)}))))")
        with_inputs = features.withColumns(
            {columns[inp.input_no]: inp.value(available_columns) for inp in used_inputs}
        )
        return with_inputs.withColumn(output_col, score).drop(*columns.values())

    def predict(self, features: DataFrame) -> DataFrame:
        """Return prediction table rows with each loan's score and the model version."""
        return self.add_score(features).select(
            *LOAN_KEY,
            "snapshot_date",
            "prediction_score",
            F.lit(self.version).cast("string").alias("model_version"),
        )

    def _log_odds(self, columns: dict[int, str]) -> str:
        nodes = {(node.tree_no, node.node_no): node for node in self.nodes}

        def compile_subtree(tree_no: int, node_no: int) -> str:
            node = nodes.get((tree_no, node_no))
            if node is None:
                raise ValueError(
                    f"Tree {tree_no} of {self.version} has no node {node_no}."
                )
            literal = double_literal(node.node_value)
            if node.left_no == NO_CHILD:
                return literal
            input_sql = columns.get(node.input_no, "null")
            left = compile_subtree(tree_no, node.left_no)
            right = compile_subtree(tree_no, node.right_no)
            if node.null_goes_left:
                return f"if({input_sql} >= {literal}, {right}, {left})"
            return f"if({input_sql} < {literal}, {left}, {right})"

        trees_sql = ", ".join(
            compile_subtree(tree_no, 0)
            for tree_no in sorted({node.tree_no for node in self.nodes})
        )
        # With chained additions, codegen would emit one method too large for the JVM to compile, which runs slower.
        return f"aggregate(array({trees_sql}), 0d, (total, leaf) -> total + leaf)"
