"""Statistical and machine learning models built on the silver star schema."""
