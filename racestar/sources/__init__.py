"""Sources and sinks: headed CSV files and Parquet-backed layer tables."""
