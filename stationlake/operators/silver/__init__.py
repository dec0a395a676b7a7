"""Transformations from bronze rows to clean readings and the silver star schema."""
