"""Shared plumbing for jobs: table access and where each job stores output."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

from velocast.sources.store import TableStore, scoped_root
from velocast.sources.tables import Tables

log = logging.getLogger("velocast")


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def current_tables(spark: SparkSession, tables_dir: str, store: TableStore | None) -> Tables:
    """The tables a workflow job works on.

    Jobs that are given one store form a chain: each reads what the one before it
    wrote. Without a store a job starts from the tables as given, so running it
    again gives the same rows.
    """
    return Tables(spark, tables_dir, store)


# Bumped when the stored layout changes, so jobs never read folders
# written in an older layout.
STORE_LAYOUT = "4"


def job_store(spark: SparkSession, tables_dir: str, job: str) -> TableStore:
    """The store a job writes to when the caller gives none.

    It sits in the shared checkpoint folder, keyed by the input folder, the
    store layout and the job, so reruns over the same input find their own
    earlier output and stream checkpoints.
    """
    key = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return TableStore(spark, scoped_root(spark, key, STORE_LAYOUT, job))
