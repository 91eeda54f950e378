"""DataFrame transformations and functions that fit small summary statistics. None of them write data."""
