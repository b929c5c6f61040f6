"""Read the timetable tables directly from the source database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Partition columns for parallel range reads of the tables that grow with traffic.
JDBC_PARTITION_COLUMNS = {"trips": "trip_id", "stop_times": "trip_id"}


@dataclass(frozen=True)
class TimetableDatabase:
    """A JDBC reader for the timetable database. Pass its ``read`` to ``extract.land_timetable``."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 32

    def read(self, table: str) -> DataFrame:
        """Read a full table, using parallel connections for the large tables."""
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **self.properties,
        }
        partition_options = {}
        if column := JDBC_PARTITION_COLUMNS.get(table):
            bounds_query = f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}) bounds"
            lower, upper = self.spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if lower is not None:
                partition_options = {
                    "column": column,
                    "lowerBound": lower,
                    "upperBound": upper,
                    "numPartitions": self.connections,
                }
        return self.spark.read.jdbc(
            self.url, table, properties=properties, **partition_options
        )
