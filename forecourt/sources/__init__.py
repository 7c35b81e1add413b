"""Data I/O: schemas, Parquet and CSV tables, uploads, output directories and versioned stores."""
