"""Dimensional ETL and data quality on Spark: build validated star schemas from raw files."""

__version__ = "0.1.0"
