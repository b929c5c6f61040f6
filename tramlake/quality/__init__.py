"""Source data quality checks, run before a load or to diagnose rejected records."""
