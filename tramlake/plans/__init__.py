"""Warehouse-level jobs: load orchestration, restarts, rebuilds and their end-to-end reports."""
