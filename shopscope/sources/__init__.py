"""Sources and sinks: Parquet tables, CSV files, zip archives, paged JSON, JDBC."""
