"""Layer locations, catalog databases and per-run work folders.

A :class:`Lake` names the three storage layers (raw, cleansed, analytics) and
the catalog database of each.  Jobs take a ``Lake`` instead of hard-coded
bucket names or environment variables, so the same code runs against a test
folder or a cluster's shared file system.

Work folders live under the session's ``spark.checkpoint.dir``, which on a
cluster names a shared, fault-tolerant file system.  Only when that setting is
absent (a local session, as in tests) does :func:`work_root` set one itself.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def _checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a unique child folder; work folders sit beside it.
        return current.rsplit("/", 1)[0]
    return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs and for streaming checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  A local session without
    one gets a fresh folder, which is also set as its checkpoint directory; a
    cluster session without one is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = _checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="trendlake-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/trendlake/{name}-{uuid.uuid4().hex[:12]}"


def _db_name(text: str) -> str:
    name = re.sub(r"[^0-9a-zA-Z_]", "_", text).lower()
    return name


@dataclass(frozen=True)
class Lake:
    """Root URIs and catalog database names of the three layers."""

    raw: str
    cleansed: str
    analytics: str
    raw_db: str
    cleansed_db: str
    analytics_db: str

    @classmethod
    def under(cls, root: str, prefix: str = "trend") -> Lake:
        """Layers as sub-folders of ``root``; databases named ``<prefix>_<layer>``.

        Catalog database names may not hold hyphens, so any character other
        than a letter, digit or underscore in ``prefix`` becomes ``_``.
        """
        root = root.rstrip("/")
        p = _db_name(prefix)
        return cls(
            raw=f"{root}/raw",
            cleansed=f"{root}/cleansed",
            analytics=f"{root}/analytics",
            raw_db=f"{p}_raw",
            cleansed_db=f"{p}_cleansed",
            analytics_db=f"{p}_analytics",
        )

    @classmethod
    def for_run(cls, spark: SparkSession, name: str) -> Lake:
        """A fresh lake under the shared work root, with databases unique to the run."""
        folder = new_run_folder(spark, name)
        suffix = folder.rsplit("-", 1)[1]
        return cls.under(folder, prefix=f"{name}_{suffix}")

    def ensure_databases(self, spark: SparkSession) -> None:
        """Create the three catalog databases, each located in its layer."""
        for db, loc in (
            (self.raw_db, self.raw),
            (self.cleansed_db, self.cleansed),
            (self.analytics_db, self.analytics),
        ):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{loc}/_db'")
