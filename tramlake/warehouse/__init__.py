"""The star schema and loaders for its eight dimensions and fact table."""
