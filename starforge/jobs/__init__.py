"""End-to-end ETL jobs.

Each job has one function that takes DataFrames and a ``..._from_files`` variant that reads folders of raw files.
Jobs log and return their metrics, such as the number of rejected lines.
"""
