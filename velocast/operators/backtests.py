"""How well thresholds would have warned of past stockouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def threshold_scores(pairs: DataFrame, thresholds: int) -> DataFrame:
    """Warnings, events, hits, precision and recall per risk and threshold 0 to ``thresholds``.

    ``pairs`` holds past forecasts (raw, capacity) beside what came (next_bikes,
    next_docks). Each pair is counted once, under the least threshold that warns of
    it; running sums over those few counts give every threshold's warnings and hits.
    """
    # A pair that no threshold warns of counts under one beyond the last.
    never = F.lit(thresholds + 1)

    def judged(risk: str, least, event) -> F.Column:
        return F.struct(
            F.lit(risk).alias("risk"), F.least(F.greatest(F.coalesce(least, never), F.lit(0)), never).cast("int").alias("threshold"),
            F.coalesce(event, F.lit(False)).cast("long").alias("event"),
        )

    sides = F.array(
        judged("empty_soon", F.col("raw"), F.col("next_bikes") <= 0),
        judged("full_soon", F.col("capacity") - F.col("raw"), F.col("next_docks") == 0),
    )
    counts = pairs.select(F.explode(sides).alias("s")).groupBy("s.risk", "s.threshold").agg(
        F.count("*").alias("n"), F.sum("s.event").alias("e")
    )
    risks = pairs.sparkSession.createDataFrame([("empty_soon",), ("full_soon",)], "risk string")
    grid = risks.select("risk", F.explode(F.sequence(F.lit(0), never)).alias("threshold")).join(counts, ["risk", "threshold"], "left")
    every = Window.partitionBy("risk")
    so_far = every.orderBy("threshold")

    def total(c: str, w) -> F.Column:
        return F.coalesce(F.sum(c).over(w), F.lit(0))

    scores = grid.select(
        "risk", "threshold", total("n", every).alias("pairs"), total("n", so_far).alias("warnings"),
        total("e", every).alias("events"), total("e", so_far).alias("hits"),
    ).where(F.col("threshold") <= thresholds)

    def share(of: str) -> F.Column:
        return F.try_divide(F.col("hits"), F.col(of))

    return scores.select("*", share("warnings").alias("precision"), share("events").alias("recall"))
