"""Data quality checks for the warehouse before a run and for the report before publishing."""
