"""Writers for result tables.

Tables that are rewritten while they are also read (profile tables, online feature tables)
are kept as numbered versions under one folder: a write adds ``version=N`` and readers take
the highest complete version. This keeps every rewrite atomic from a reader's point of view
without a table format on the classpath.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clickwise.sources.tables import path_exists


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written.

    The count is observed while writing, so the input is not scanned a second time.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def _versions(spark: SparkSession, folder: str) -> list[int]:
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def latest_version(spark: SparkSession, folder: str) -> int | None:
    versions = _versions(spark, folder)
    return versions[-1] if versions else None


def read_versioned(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest complete version of a versioned table, or None when there is none."""
    version = latest_version(spark, folder)
    if version is None:
        return None
    return spark.read.parquet(f"{folder}/version={version}")


def write_versioned(df: DataFrame, folder: str) -> int:
    """Write ``df`` as the next version of a versioned table; return the version number."""
    spark = df.sparkSession
    current = latest_version(spark, folder)
    version = 0 if current is None else current + 1
    df.write.mode("overwrite").parquet(f"{folder}/version={version}")
    return version
