"""Versioned Parquet tables for job outputs.

Parquet has no UPDATE or MERGE, and Spark refuses to overwrite a path it is
reading. Each write of a table therefore appends a new version, and readers
take the newest one. Upserts are pure DataFrame functions; this module only
decides where their results go. One writer per table is assumed.

Everything lives under a root folder that must be shared by the cluster, by
default the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_COL = "_version"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The folder is also registered as the checkpoint directory, so
    ``DataFrame.checkpoint()`` works. Raises when the session names none: a
    machine-local default would lose data when executors go away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as it takes it.

    Works for every store that Spark can read; a path without a scheme is on
    the cluster's default file system.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder and cut its plan.

    Iterative jobs call this once per round so plans do not grow, and
    later stages restart from the saved files when an executor is lost.
    Writing the checkpoint reuses the shuffle output of the pass that
    counts it, so only the last stage runs twice.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written_once(df: DataFrame) -> DataFrame:
    """Write a table into the shared checkpoint folder and read it back.

    Unlike a checkpoint, this runs the plan a single time, which pays off when its
    last stage is costly, and later plans know the table's real size. Sizes estimated
    from plans multiply with every join of an iteration.
    """
    path = f"{checkpoint_root(df.sparkSession)}/velocast/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Cache a DataFrame that several actions read.

    Only for plans that do not grow across iterations; a lost cache block
    is recomputed from the plan.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


#: Rows of a few narrow columns that every executor can hold.
BROADCAST_ROWS = 500_000


def broadcast_within(small: DataFrame, rows: int) -> DataFrame:
    """Mark a counted table of narrow rows for broadcast, up to ``BROADCAST_ROWS``.

    A larger one is left to Spark, which shuffles both sides of the join.
    """
    return F.broadcast(small) if rows <= BROADCAST_ROWS else small


def scoped_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root, keyed by the given names."""
    tag = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/velocast/{parts[-1] if parts else 'tables'}-{tag}"


class TableStore:
    """Tables kept as numbered versions under ``root/<table>/_version=N``.

    Every write makes a new version folder; Spark's ``_SUCCESS`` marker shows
    it committed, so an empty table is still a version, and a folder left by
    a failed attempt is skipped (and never reused or removed).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Schemas of tables written through this store, so reads skip inference.
        self._schemas: dict = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _version_path(self, name: str, v: int) -> str:
        return f"{self.path(name)}/{VERSION_COL}={v}"

    def _versions(self, name: str) -> tuple[list[int], list[int]]:
        """(committed versions, every version folder present)."""
        prefix = f"{VERSION_COL}="
        fs, folder = file_system(self.spark, self.path(name))
        if not fs.exists(folder):
            return [], []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        present = sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix))
        done = [v for v in present if fs.exists(file_system(self.spark, f"{self._version_path(name, v)}/_SUCCESS")[1])]
        return done, present

    def latest_version(self, name: str) -> int | None:
        done, _ = self._versions(name)
        return done[-1] if done else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def _reader(self, name: str):
        schema = self._schemas.get(name)
        return self.spark.read if schema is None else self.spark.read.schema(schema)

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """The newest committed version of a table, or ``default`` when none exists."""
        v = self.latest_version(name)
        return default if v is None else self.read_version(name, v)

    def read_version(self, name: str, v: int) -> DataFrame:
        """One committed version of a table."""
        return self._reader(name).parquet(self._version_path(name, v))

    def _next(self, name: str) -> int:
        _, present = self._versions(name)
        return (present[-1] if present else 0) + 1

    def write(self, name: str, df: DataFrame, sort_within: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version and return the written table."""
        out = df.sortWithinPartitions(*sort_within) if sort_within else df
        v = self._next(name)
        out.write.parquet(self._version_path(name, v))
        self._schemas[name] = out.schema
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows as a new batch; :meth:`read_all` returns every batch."""
        v = self._next(name)
        df.write.parquet(self._version_path(name, v))
        self._schemas[name] = df.schema

    def read_all(self, name: str, default: DataFrame | None = None) -> DataFrame | None:
        """All committed batches of a table, or ``default`` when none exist."""
        done, _ = self._versions(name)
        if not done:
            return default
        return self._reader(name).parquet(*[self._version_path(name, v) for v in done])
