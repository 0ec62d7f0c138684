"""Reading corpus tables and cutting lineage with written tables."""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens import session


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` once below the shared ``folder`` and read it back.

    Later steps then read committed files, which outlive any executor and do
    not change when a task runs again.
    """
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(documents: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``documents`` with a number ``row`` that tells repeated rows apart.

    The numbers hold for one scan: another one may split the files otherwise.
    """
    return documents.select(F.monotonically_increasing_id().alias("row"), *columns)


def stored_rows(documents: DataFrame, folder: str) -> DataFrame:
    """Store each row of ``documents`` as ``document`` with its number ``row``.

    Steps that bring rows together by number all read this table, so the number
    of a row stays the same however their scans are split.
    """
    return stored(numbered(documents, F.struct("*").alias("document")), folder, "documents")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents of the table ``rows`` of stored rows, but for the stored numbers ``dropped``."""
    return rows.join(if_small(dropped), "row", "left_anti").select("document.*")


def if_small(stored_rows: DataFrame, limit: int = 2_000_000) -> DataFrame:
    """Broadcast a stored table of one number a row up to ``limit`` rows (about 50 MB).

    A larger one is returned as it is, and joins by a shuffle.
    """
    return F.broadcast(stored_rows) if stored_rows.count() <= limit else stored_rows


# Run folders that the pipeline stage at hand has made, or the last one left.
_STAGE_FOLDERS: list[str] = []
_IN_STAGE: list[bool] = []


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for the tables of one run of an operator."""
    session.prepare(spark)
    folder = session.run_dir(spark, name)
    if _IN_STAGE:
        _STAGE_FOLDERS.append(folder)
    return folder


def free_last_stage(spark: SparkSession) -> None:
    """Free the work tables and shuffle files of the pipeline stage whose result is stored by now."""
    jvm = spark.sparkContext._jvm
    while _STAGE_FOLDERS:
        path = jvm.org.apache.hadoop.fs.Path(_STAGE_FOLDERS.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    # Spark deletes shuffle files when the driver drops the plans that refer to them.
    gc.collect()
    jvm.java.lang.System.gc()


def pipeline_stage(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage (spark, docs, sf_dir) that frees the work of the one before when it starts.

    Its own result must be stored before the next stage starts.
    """

    @wraps(work)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        free_last_stage(spark)
        _IN_STAGE.append(True)
        try:
            return work(spark, docs, sf_dir)
        finally:
            _IN_STAGE.pop()

    return run
