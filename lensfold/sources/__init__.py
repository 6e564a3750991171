"""Sources and sinks: file listings, ZIP archives, Parquet and CSV."""
