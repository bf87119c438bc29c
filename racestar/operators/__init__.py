"""Reusable DataFrame operators: keying, joining, ranking, profiling and deduplication.

Each takes DataFrames and column names and returns a DataFrame; none prints or collects
data-sized results to the driver."""
