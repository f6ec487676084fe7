"""Readers and writers at the edges of the jobs."""

from velocast.sources.store import TableStore, checkpoint_root, cut_lineage
from velocast.sources.tables import Tables

__all__ = ["TableStore", "Tables", "checkpoint_root", "cut_lineage"]
