"""Writers for files, catalog tables, tables versioned by load number, and relational databases."""
