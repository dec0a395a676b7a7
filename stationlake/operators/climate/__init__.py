"""Climate statistics by state and region."""
