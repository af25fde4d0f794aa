"""DataFrame operators. They take and return DataFrames and are independent of where inputs are stored.

An operator with a ``by`` argument processes each group of those columns separately within a single
Spark job. Without it, all rows are treated as one corpus.
"""
