"""Dataset-agnostic transformations. Column names, limits and dates are passed as arguments.

Every operator is designed for data skew, where a single key may hold a large share of all rows.
Window functions run only over groups that were first reduced to a bounded size, and joins on
skewed keys use ``joins.lookup_join``.
"""
