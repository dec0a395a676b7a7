"""Transformations from raw records to bronze rows, and audits of the bronze layer."""
