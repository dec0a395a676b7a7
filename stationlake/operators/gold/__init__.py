"""Gold tables and the reports derived from them."""
