"""Table profiling, data quality rules and checks on delivered station data."""
