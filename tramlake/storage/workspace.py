"""Work folders under ``spark.checkpoint.dir``, which every executor can reach."""

from __future__ import annotations

import re
import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tramlake.storage.files import Folder

SINGLE_MACHINE_MASTER = re.compile(r"local(\[.*\])?")

_materialized_folders: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not SINGLE_MACHINE_MASTER.fullmatch(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tramlake-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_root(spark)).new_temporary_folder(
        f"tramlake-{label}"
    )


def materialize(df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to a work folder and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    result supports column pruning and gives the planner accurate size statistics.

    If ``replacing`` is a previous result of this function, its folder is deleted after the write,
    so intermediate results do not accumulate across iterations. Any other DataFrame is ignored.
    """
    spark = df.sparkSession
    root = Folder(spark, get_shared_root(spark))
    path = f"{root.new_temporary_folder('tramlake-step')}/rows"
    df.write.parquet(path)
    if replacing is not None and replacing in _materialized_folders:
        _materialized_folders.pop(replacing).remove_temporary_folders()
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = root
    return materialized_df
