"""OLAP cube over the star schema: ad-hoc queries, processing and aggregate tables."""
