"""The operator's raw data: declared schemas, table readers, CSV files and the timetable extract."""
