"""Per-station time series and statistics."""
