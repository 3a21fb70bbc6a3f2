"""Table schemas, Parquet readers and the warehouse that jobs commit to."""
