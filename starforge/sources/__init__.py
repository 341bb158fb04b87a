"""Readers for raw JSON, delimited text, SAS files and code lists.

Reading and parsing are separate steps: :mod:`starforge.sources.files` loads a directory as one row per
line or per file, and the other modules parse such rows regardless of where they are stored.
"""
