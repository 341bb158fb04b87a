"""Text preprocessing for language-model training: filtering, deduplication, scanning, mixing and chat formatting.

Unless documented otherwise, an operator takes a DataFrame with ``doc_id`` and ``text``, preserves all input
rows and columns, and appends its output columns. An input column with the same name as an output column
is replaced; no other column names are reserved.
"""
