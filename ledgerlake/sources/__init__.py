"""Sources: Parquet table folders, the literal type dimension, JDBC and single-file databases."""
