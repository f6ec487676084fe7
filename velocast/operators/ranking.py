"""Global row numbers and previous rows without funnelling all rows through one task.

``row_number()`` over a window with no partition runs in a single task. Here
rows are range-partitioned on the order, numbered inside each partition, and
shifted by the sizes of the partitions before them. Only one count per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velocast.sources.store import cut_lineage


def with_row_number(
    df: DataFrame, order: list[Column | str], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order``; the order must be a total order."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id()
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    # One row per partition: its size bound is the partition count.
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    return (
        tagged.join(F.broadcast(offsets.select("_pid", "_p0", "_off")), "_pid")
        .withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("long"))
        .drop("_pid", "_pos", "_p0", "_off")
    )


def with_previous(df: DataFrame, order: list[str], columns: list[str], name: str) -> DataFrame:
    """Add ``name``: a struct of the given columns of the row before, in ``order`` over the whole table.

    Rows are range-partitioned on the order, and each partition hands its last row
    on to the next, so that no key's rows must fit in one task. The first row of all
    has NULL.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
    held = T.StructType([df.schema[c] for c in columns])

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.StructArray.from_arrays([batch.column(c) for c in columns], columns)
                last = rows.slice(batch.num_rows - 1)
                earlier = pa.concat_arrays([before if before is not None else pa.nulls(1, rows.type), rows[:-1]])
                before = last
                yield pa.RecordBatch.from_arrays([*batch.columns, earlier], [*batch.schema.names, name])

    shifted = cut_lineage(ordered.mapInArrow(shift, T.StructType([*ordered.schema.fields, T.StructField(name, held)])))
    lasts = shifted.groupBy("_pid").agg(F.max_by(F.struct(*columns), F.struct(*order)).alias("_last"))
    # One row per partition: its size bound is the partition count.
    handed = lasts.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_handed"))
    return shifted.join(F.broadcast(handed), "_pid").withColumn(name, F.coalesce(name, "_handed")).drop("_pid", "_handed")
