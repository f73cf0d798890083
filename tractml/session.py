"""Session helpers: recommended settings and the shared work folder.

Jobs write intermediate tables, fitted statistics and saved models below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be visible to every executor
(HDFS, S3, a shared mount), so lineage cut there survives the loss of an executor.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings that matter for these jobs at any scale. AQE coalesces the small shuffles of
# per-feature statistics and splits skewed partitions (one town holds ~10% of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

# Bump when the layout of written tables or saved models changes, so that stale
# artefacts in the work folder are never reused.
WORKSPACE_VERSION = "1"


def _code_version() -> str:
    """Hash of the package's code and SQL: artefacts written by other code are not
    reused, since a changed rule would silently disagree with them."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings of RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the cluster names none: a machine-local fallback would lose data when an
    executor is lost.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _fingerprint(spark: SparkSession, tables_dir: str, tables: Sequence[str]) -> str:
    """Short id of the content of some input tables, so artefacts of different inputs
    never mix. Spark lists the files, so any storage it reads will do."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{tables_dir}/{name}.parquet" for name in tables])
             .select(F.xxhash64("path", "length", F.unix_micros("modificationTime")).alias("h")))
    found = files.agg(F.count("h"), F.sum(F.col("h").cast("decimal(38,0)"))).first()
    parts = [tables_dir, *tables, *map(str, found), WORKSPACE_VERSION, CODE_VERSION]
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def committed(spark: SparkSession, path: str) -> bool:
    """True when the job that wrote the table at ``path`` finished."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return False


class Workspace:
    """Folder of written tables and models derived from some tables of an input folder.

    It changes with the content of ``tables`` only: a model made from readings stays where
    it is when new requests arrive, and is fitted anew when new readings do.

    Jobs that share fitted artefacts (fences, moments, the tuned forest) read them from
    here instead of refitting, so every report of a run describes the same fitted unit.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, tables: Sequence[str],
                 root: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        base = root if root is not None else f"{checkpoint_root(spark)}/tractml"
        self.root = f"{base.rstrip('/')}/{_fingerprint(spark, self.tables_dir, tables)}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table_path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def exists(self, *parts: str) -> bool:
        """True when a committed output is there: a table whose write job finished
        (Spark's ``_SUCCESS``) or a model marked by :meth:`commit` after its save."""
        path = self.path(*parts)
        return committed(self.spark, path) or committed(self.spark, f"{path}/_committed")

    def commit(self, *parts: str) -> None:
        """Mark a saved model complete. A model save writes metadata before its stages,
        so only this marker, written after the save returns, makes it reusable."""
        self.spark.createDataFrame([("ok",)], "status string").coalesce(1).write.mode(
            "overwrite").text(self.path(*parts, "_committed"))
