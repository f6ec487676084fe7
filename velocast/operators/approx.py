"""Approximate trip statistics with bounded error.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``)
and distinct counts use HyperLogLog++ (``approx_count_distinct``); both
aggregate partially per partition, so a hub station's volume never reaches a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def trip_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of trip minutes per bike type; counts exact."""
    x = trips.where(
        F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & (F.col("ended_at") > F.col("started_at"))
    ).select(
        "rideable_type",
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / 6e7).alias("m"),
    )
    q = F.percentile_approx("m", [0.5, 0.9, 0.99], accuracy)
    return x.groupBy("rideable_type").agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q")).select(
        "rideable_type", "trip_count",
        F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p90_minutes"), F.col("q")[2].alias("p99_minutes"),
    )


def distinct_bikes_per_station(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate distinct bikes per start station."""
    x = trips.where(F.col("start_station_id").isNotNull())
    return x.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("bike_id", rsd).cast("long").alias("distinct_bikes"),
    )


def top_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent (start, end) routes.

    Routes are counted with a grouped count, which Spark combines on the map
    side, so a hot route costs one row per partition before the shuffle; the
    counts are exact, which is within any allowed estimate error. The top n
    is a partial top-k per partition.
    """
    x = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    return x.groupBy("start_station_id", "end_station_id").agg(F.count(F.lit(1)).alias("trip_count")).orderBy(
        F.col("trip_count").desc(), "start_station_id", "end_station_id"
    ).limit(n)
