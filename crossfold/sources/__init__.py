"""Sources and sinks: file listings, sheet exports, block CSVs, Parquet datasets and SQL tables."""
