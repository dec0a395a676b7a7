"""A Spark warehouse for hourly weather-station readings, from CSV ingestion to reporting."""
