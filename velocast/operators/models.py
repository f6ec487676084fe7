"""Learned models: stockout risk from status history, and station net flow.

Examples are built with joins on (station, time bucket) rather than windows
over a whole station, so a busy station spreads over many tasks. Models are
Spark ML estimators, trained across the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.functions.time import epoch_micros, slot_columns, ts_lit
from velocast.operators.demand import movements
from velocast.sources.store import cut_lineage, reuse

BUCKET_S = 15 * 60


def _bucket(ts) -> F.Column:
    return F.floor(epoch_micros(ts) / F.lit(BUCKET_S * 1_000_000))


def next_observation(obs: DataFrame, lo_min: int = 15, hi_min: int = 30) -> DataFrame:
    """For each observation, the same station's first one in [t + lo, t + hi].

    Ties on time go to the greatest id. ``obs`` has (id, station_id,
    last_reported, num_bikes_available, num_docks_available). The range join
    is an equi-join on (station, 15-minute bucket) over the few buckets the
    range touches, followed by an exact filter.
    """
    lo = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lo_min))
    hi = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(hi_min))
    probe = obs.select(
        F.col("id").alias("o_id"), "station_id", F.col("last_reported").alias("o_at"),
        F.explode(F.sequence(_bucket(F.col("last_reported") + lo), _bucket(F.col("last_reported") + hi))).alias("b"),
    )
    later = obs.select(
        F.col("id").alias("n_id"), "station_id", F.col("last_reported").alias("n_at"),
        F.col("num_bikes_available").alias("n_bikes"), F.col("num_docks_available").alias("n_docks"),
        _bucket(F.col("last_reported")).alias("b"),
    )
    c = probe.join(later, ["station_id", "b"]).where(
        (F.col("n_at") >= F.col("o_at") + lo) & (F.col("n_at") <= F.col("o_at") + hi)
    )
    best = c.groupBy("o_id").agg(
        F.min(F.struct(F.col("n_at"), (-F.col("n_id")).alias("neg_id"), "n_bikes", "n_docks")).alias("n")
    )
    return best.select(
        "o_id", F.col("n.n_at").alias("next_at"), F.col("n.n_bikes").alias("next_bikes"),
        F.col("n.n_docks").alias("next_docks"),
    )


def previous_observation(obs: DataFrame) -> DataFrame:
    """For each observation, the same station's latest earlier one, however old.

    Ties on time go to the greatest id. It is sought among the reports of the
    same 15 minutes, else it is the last report of the station's previous
    bucket that has any; only one row per bucket is ordered per station.
    """
    report = F.struct(F.col("last_reported").alias("p_at"), F.col("id").alias("p_id"), F.col("num_bikes_available").alias("p_bikes"))
    x = obs.select(
        F.col("id").alias("o_id"), "station_id", _bucket(F.col("last_reported")).alias("b"),
        epoch_micros(F.col("last_reported")).alias("at"), report.alias("r"),
    )
    lasts = x.groupBy("station_id", "b").agg(F.max("r").alias("r"))
    before = lasts.select("station_id", "b", F.lag("r").over(Window.partitionBy("station_id").orderBy("b")).alias("before"))
    earlier = Window.partitionBy("station_id", "b").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = x.withColumn("p", F.max("r").over(earlier)).join(before, ["station_id", "b"])
    p = F.coalesce("p", "before")
    return found.where(p.isNotNull()).select("o_id", p["p_at"].alias("prev_at"), p["p_bikes"].alias("prev_bikes"))


def stockout_examples(status: DataFrame, station: DataFrame) -> DataFrame:
    """Labelled examples: is the station empty or full 15-30 minutes later?"""
    obs = status.where(F.col("num_bikes_available").isNotNull() & F.col("last_reported").isNotNull()).join(
        station.select("station_id"), "station_id", "left_semi"
    )
    nxt = next_observation(obs)
    prv = previous_observation(obs)
    x = obs.join(nxt, obs.id == nxt.o_id).drop("o_id").join(prv, F.col("id") == prv.o_id, "left").drop("o_id")
    x = x.join(station.select("station_id", "capacity"), "station_id", "left")
    label = (
        F.coalesce(F.col("next_bikes") <= 0, F.lit(False)) | F.coalesce(F.col("next_docks") == 0, F.lit(False))
    ).cast("int")
    return x.withColumn("label", label)


EXAMPLE_COLUMNS = [
    "id", "station_id", "last_reported", "num_bikes_available", "num_docks_available", "capacity", "is_renting",
    "is_returning", "prev_at", "prev_bikes", "label",
]
STOCKOUT_FEATURES = [
    "bikes", "docks", "cap", "fill", "low1", "low3", "full1", "full3", "trend", "hour_sin", "hour_cos",
    "renting", "returning", "empty_now", "full_now", "min_side", "dow",
]


def stockout_features(x: DataFrame) -> DataFrame:
    bikes = F.col("num_bikes_available").cast("double")
    docks = F.coalesce(F.col("num_docks_available"), F.lit(0)).cast("double")
    cap = F.coalesce(F.col("capacity"), F.lit(0)).cast("double")
    total = F.greatest(bikes + docks, F.lit(1.0))
    minutes = F.hour("last_reported") * 60 + F.minute("last_reported")
    ang = minutes * F.lit(2 * 3.141592653589793 / 1440)
    gap = F.timestamp_diff("SECOND", F.col("prev_at"), F.col("last_reported")) / 900.0
    return x.select(
        "*",
        bikes.alias("bikes"), docks.alias("docks"), cap.alias("cap"), (bikes / total).alias("fill"),
        (bikes <= 1).cast("double").alias("low1"), (bikes <= 3).cast("double").alias("low3"),
        (docks <= 1).cast("double").alias("full1"), (docks <= 3).cast("double").alias("full3"),
        F.coalesce((bikes - F.col("prev_bikes")) / F.greatest(gap, F.lit(0.1)), F.lit(0.0)).alias("trend"),
        F.sin(ang).alias("hour_sin"), F.cos(ang).alias("hour_cos"),
        F.coalesce(F.col("is_renting").cast("double"), F.lit(1.0)).alias("renting"),
        F.coalesce(F.col("is_returning").cast("double"), F.lit(1.0)).alias("returning"),
        (bikes <= 0).cast("double").alias("empty_now"), (docks <= 0).cast("double").alias("full_now"),
        F.least(bikes, docks).alias("min_side"), (F.dayofweek("last_reported") - 1).cast("double").alias("dow"),
    )


def stockout_risk_model(status: DataFrame, station: DataFrame, split_at: dt.datetime) -> DataFrame:
    """Train on examples before ``split_at``, score those from then on."""
    # Training and scoring read the examples several times; only what features need is kept.
    ex = stockout_features(cut_lineage(stockout_examples(status, station).select(*EXAMPLE_COLUMNS)))
    train = ex.where(F.col("last_reported") < ts_lit(split_at))
    test = ex.where(F.col("last_reported") >= ts_lit(split_at))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=STOCKOUT_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, seed=7),
    ])
    model = pipe.fit(train)
    scored = model.transform(test)
    return scored.select(
        "id", "station_id", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
    )


CELL = ["station_id", "day_of_week", "hour_of_day"]
SIDES = ["departures", "arrivals"]


def flow_cells(trips: DataFrame, stations: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Trips per station, weekday and hour from ``since`` to before ``until``, empty windows included.

    A cell holds how many 15-minute windows it has in that time (``windows``), its
    departures and arrivals, and the sum of its windows' squared net flows. Windows
    without a trip have no row of their own: they count by number.
    """
    inside = movements(trips).where((F.col("at") >= F.lit(since)) & (F.col("at") < F.lit(until)))
    arrivals, departures = F.count_if("is_arrival"), F.count_if(~F.col("is_arrival"))
    by_window = inside.groupBy("station_id", _bucket("at").alias("w")).agg(
        departures.alias("departures"), arrivals.alias("arrivals"), F.min("at").alias("at")
    )
    day, hour, _ = slot_columns("at")
    counts = by_window.groupBy("station_id", day, hour).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
        F.sum(F.pow(F.col("arrivals") - F.col("departures"), 2)).alias("squares"),
    )
    days = [sum((since + dt.timedelta(d)).isoweekday() % 7 == k for d in range((until - since).days)) for k in range(7)]
    week = F.explode(F.array(*[F.struct(F.lit(k).alias("day_of_week"), F.lit(4 * n).alias("windows")) for k, n in enumerate(days)]))
    every = stations.select("station_id").distinct().select("station_id", week.alias("d")).select(
        "station_id", "d.*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    )
    return every.join(counts, CELL, "left").na.fill(0, [*SIDES, "squares"])


class FlowModel:
    """Expected departures and arrivals per 15 minutes: Poisson counts with a rate per station and a common week.

    A station's own rate is the offset of its cells; what is learnt is how rates
    rise and fall over the hours and weekdays.
    """

    def __init__(self, cells: DataFrame):
        cells = reuse(cells)
        every = Window.partitionBy("station_id")
        self.rates = cells.groupBy("station_id").agg(*[(F.sum(s) / F.sum("windows")).alias(f"{s}_rate") for s in SIDES])
        self.week = {}
        for side in SIDES:
            rate = F.sum(side).over(every) / F.sum("windows").over(every)
            x = cells.where("windows > 0").withColumns({"rate": rate, "mean": F.col(side) / F.col("windows")}).where("rate > 0")
            # Every step of the fit reads these rows again: one per station, weekday and hour.
            x = x.select(*CELL, "windows", "mean", F.log("rate").alias("offset")).coalesce(8).cache()
            shape = GeneralizedLinearRegression(
                family="poisson", link="log", labelCol="mean", weightCol="windows", offsetCol="offset", regParam=1e-3, maxIter=50
            )
            encode = OneHotEncoder(inputCols=["hour_of_day", "day_of_week"], outputCols=["hour", "day"])
            self.week[side] = Pipeline(stages=[encode, VectorAssembler(inputCols=["hour", "day"], outputCol="features"), shape]).fit(x)
            x.unpersist()

    def with_flow(self, points: DataFrame) -> DataFrame:
        """Add ``learned_flow``, the expected net flow of rows with a station, weekday and hour; 0 without history."""
        x = points.join(self.rates, "station_id", "left").withColumn("offset", F.lit(0.0))
        for side, model in self.week.items():
            x = model.transform(x).withColumn(side + "_share", F.col("prediction")).drop("hour", "day", "features", "prediction")
        departures, arrivals = (F.coalesce(F.col(f"{s}_rate") * F.col(f"{s}_share"), F.lit(0.0)) for s in SIDES)
        return x.withColumn("learned_flow", arrivals - departures).drop("offset", *[f"{s}_{c}" for s in SIDES for c in ("rate", "share")])


def flow_errors(cells: DataFrame, flows: list[str]) -> dict[str, float]:
    """Mean squared error over all windows, empty ones included, of forecasts held by the cells."""
    net = F.col("arrivals") - F.col("departures")

    def error(flow: str) -> F.Column:
        return F.sum(F.col("squares") - 2 * F.col(flow) * net + F.col("windows") * F.pow(flow, F.lit(2))) / F.sum("windows")

    return cells.agg(*[error(f).alias(f) for f in flows]).first().asDict()
