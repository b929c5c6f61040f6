"""Read the depots' CSV files line by line and split the lines into fields for staging.

The files have one header line, use LF as the line separator and do not support quoting. They are
read as text because a CSV parser would hide issues that the loaders must report: blank lines,
missing fields and extra commas.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substr,
    url_decode,
)

from tramlake.functions.text import empty_to_null
from tramlake.operators.frames import union_by_name
from tramlake.session import run_concurrently
from tramlake.storage.files import Folder
from tramlake.storage.store import Store

HEADER_LINE = 1


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file type and its declared fields, all of which are staged as strings."""

    name: str
    fields: tuple[str, ...]

    @property
    def source_table(self) -> str:
        """The name of the source table that archives the raw lines."""
        return f"{self.name}_csv"

    @property
    def staging_table(self) -> str:
        """The name of the staging table that holds the current delivery as strings."""
        return f"{self.name}_staging"

    def pieces(self) -> Column:
        """Split ``line_text`` on commas. Any extra commas remain in the last field."""
        return F.split("line_text", ",", len(self.fields))

    def split(self, lines_df: DataFrame) -> DataFrame:
        """Drop header lines and add a raw string column per field, null if empty or missing."""
        parts = self.pieces()
        fields = {
            name: empty_to_null(get(parts, i)) for i, name in enumerate(self.fields)
        }
        return lines_df.filter(col("line_no") != HEADER_LINE).withColumns(fields)

    def stage(self, lines_df: DataFrame, store: Store) -> DataFrame:
        """Overwrite the staging table with the split lines and return the staged rows."""
        return store.save(self.staging_table, self.split(lines_df))


TRAM_FILES = CsvLayout(
    "trams", ("tram_id", "model", "production_date", "last_service_date")
)
MALFUNCTION_FILES = CsvLayout("malfunctions", ("malfunction_id", "type", "description"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all UTF-8 files under a folder as ``file_name``, ``line_no`` and ``line_text``.

    File names are relative to the folder, and carriage returns are preserved. Large files are read
    in parallel blocks: lines are numbered within each block and then offset by the line count of
    the preceding blocks.
    """
    block_key = ["path", "block_start"]
    reader = spark.read.schema("line_text string")
    lines_df = reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        "line_text",
    )
    running_total = F.sum("count").over(
        Window.partitionBy("path").orderBy("block_start")
    )
    offsets_df = (
        lines_df.groupBy(*block_key)
        .count()
        .withColumn("offset", running_total - col("count"))
    )
    line_in_block = row_number().over(
        Window.partitionBy(*block_key).orderBy("reading_order")
    )
    return (
        lines_df.withColumn("reading_order", monotonically_increasing_id())
        .withColumn("line_in_block", line_in_block)
        .join(offsets_df, block_key)
        .select(
            _relative_path("path", Folder(spark, folder).uri).alias("file_name"),
            (col("offset") + col("line_in_block")).alias("line_no"),
            "line_text",
        )
    )


def stage_deliveries(
    deliveries: Mapping[CsvLayout, DataFrame], store: Store
) -> DataFrame:
    """Reload the staging tables from raw lines and union their rows, naming fields by position."""
    tasks = [
        partial(layout.stage, lines_df, store)
        for layout, lines_df in deliveries.items()
    ]
    return union_by_name(
        staged_df.select(
            lit(layout.name).alias("source"),
            "file_name",
            *(
                col(name).alias(f"field_{i}")
                for i, name in enumerate(layout.fields, start=1)
            ),
        )
        for layout, staged_df in zip(
            deliveries, run_concurrently(store.spark, *tasks), strict=True
        )
    )


def _relative_path(encoded_path_column: str, root_uri: str) -> Column:
    path = url_decode(replace(col(encoded_path_column), lit("+"), lit("%2B")))
    return substr(regexp_replace(path, ":///", ":/"), lit(len(root_uri) + 2))
