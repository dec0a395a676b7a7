"""Sources and sinks: CSV deliveries, Parquet directories and catalog tables."""
