"""Whole jobs addressed by name. Each takes a SparkSession and the folder that
holds the tables (``<name>.parquet``) and returns a DataFrame."""
