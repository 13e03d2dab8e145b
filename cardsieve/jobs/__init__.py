"""End-to-end jobs that take DataFrames as input and write tables, models and reports."""
