"""Session settings and the shared folder that jobs write their tables into.

Jobs that write tables (feature tables, quarantines, decision logs, model runs, stream
checkpoints) place them under one shared root. On a cluster that root must be a shared
file system, so it is read from the session's ``spark.checkpoint.dir`` setting; a caller may
also pass it explicitly. Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def session(master: str | None = None, app_name: str = "clickwise", **conf: str) -> SparkSession:
    """Return a session with the settings these jobs rely on.

    Time is kept in UTC, adaptive execution (with skew-join splitting) is on and the web UI is
    off. Extra settings are passed as keyword arguments with dots replaced by ``__``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # Remove checkpoint files of frames that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; set it to a shared folder or pass a root explicitly"
        )
    return root.rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A folder of named tables for one job run.

    ``Workspace.fresh(spark, "build")`` makes a new, uniquely named folder under the shared
    root, so concurrent or repeated runs never see each other's files. ``Workspace.at(path)``
    reuses an existing folder, for example to resume a stream from its checkpoint.
    """

    root: str

    @staticmethod
    def fresh(spark: SparkSession, name: str, root: str | None = None) -> "Workspace":
        base = (root or shared_root(spark)).rstrip("/")
        return Workspace(f"{base}/clickwise/{name}-{uuid.uuid4().hex[:12]}")

    @staticmethod
    def at(path: str) -> "Workspace":
        return Workspace(path.rstrip("/"))

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def child(self, name: str) -> "Workspace":
        return Workspace(self.path(name))


def tracking_root(spark: SparkSession, root: str | None = None) -> str:
    """The shared folder of the model tracking store (experiments, runs and artifacts)."""
    return f"{(root or shared_root(spark)).rstrip('/')}/clickwise/tracking"
