"""Mixing of sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.frames import semi_sized
from velocast.operators.ranking import with_row_number
from velocast.sources.store import cut_lineage

#: Documents of one source and size that are ranked in one task.
RANKED_TOGETHER = 50_000
#: Newton steps end when every source is this close to its target, as a share of it.
CLOSE = 1e-6
MAX_STEPS = 60


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, cap: float) -> DataFrame:
    """Each source's target: columns source, source_size, number and target.

    Sources in order of code points, null last, weigh what weights says, over
    and over. Together they get share times all words. A source stops at cap
    times its own size; what it would get beyond goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_row_number(sources, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights)).cast("int") + 1)
    sources = cut_lineage(sources.withColumn("weight", weight.cast("double")))
    most = F.col("source_size") * cap
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * min(share, cap)
    level = 0.0
    while True:
        # Words per unit of weight, if the sources that stopped so far stay where they are.
        full = most <= F.col("weight") * level
        stopped, open_weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        higher = (total - (stopped or 0)) / open_weight if open_weight else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.select("source", "source_size", "number", F.least(most, F.col("weight") * level).alias("target"))


def _tilts(bins: DataFrame, sources: DataFrame, n_sources: int, cap: float) -> DataFrame:
    """Solve the dual: per source, the tilt at which its documents' rates meet the target.

    Newton steps for all sources at once over counts by size. Each keeps the
    range its solution lies in and halves it where a step would leave it.
    """
    rate = F.exp(F.col("tilt") * F.col("x"))
    words = F.col("n") * F.col("size")
    state = sources.where("target > 0").select(
        "number", "target", F.lit(0.0).alias("tilt"), F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")
    )
    for _ in range(MAX_STEPS):
        sums = bins.join(semi_sized(state, n_sources), "number").groupBy("number", "target", "tilt", "low", "high").agg(
            F.sum(words * F.least(rate, F.lit(cap))).alias("got"),
            F.sum(F.when(rate < cap, words * F.col("x") * rate)).alias("slope"),
        )
        over = F.col("got") > F.col("target")
        ranged = sums.select(
            "number",
            "target",
            "tilt",
            "got",
            F.when(over, F.col("low")).otherwise(F.col("tilt")).alias("low"),
            F.when(over, F.col("tilt")).otherwise(F.col("high")).alias("high"),
            (F.col("tilt") - F.try_divide(F.col("got") - F.col("target"), "slope")).alias("step"),
        )
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        off = F.abs(F.col("got") / F.col("target") - 1)
        following = F.when(off <= CLOSE, F.col("tilt")).when(inside, F.col("step")).otherwise((F.col("low") + F.col("high")) / 2)
        stepped = cut_lineage(ranged.select("number", "target", following.alias("tilt"), "low", "high", off.alias("off")))
        state = stepped.drop("off")
        if (stepped.agg(F.max("off")).first()[0] or 0) <= CLOSE:
            break
    return state.select("number", "tilt")


def _copies_by_size(bins: DataFrame, sources: DataFrame, n_sources: int, cap: float) -> DataFrame:
    """Round the rates of each source's sizes to whole copies, from the longest documents on.

    Rounding running totals keeps every partial sum within one copy, so a
    source misses its target by less than its longest document.
    """
    # A source that stopped at the cap takes every document cap times.
    full = F.col("target") >= F.col("source_size") * cap * (1 - CLOSE)
    tilts = _tilts(bins, sources.where(~full), n_sources, cap)
    tilted = bins.join(semi_sized(sources, n_sources), "number").join(semi_sized(tilts, n_sources), "number", "left")
    rate = F.when(full, F.lit(cap)).otherwise(F.least(F.exp(F.coalesce("tilt", F.lit(-60.0)) * F.col("x")), F.lit(cap)))
    down = Window.partitionBy("number").orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, 0)
    reached = F.floor(F.sum(F.col("n") * F.col("rate")).over(down) + 0.5 - 1e-9)
    before = F.lag("reached", 1, 0).over(Window.partitionBy("number").orderBy(F.desc("size")))
    return (
        tilted.withColumn("rate", rate)
        .withColumn("reached", reached)
        .withColumn("copies", F.least(F.col("reached") - before, F.floor(F.col("n") * cap)))
        .select("number", "size", "n", "copies", "target")
    )


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    cap: float = 2.0,
    cut: bool = True,
) -> DataFrame:
    """Decide how many words, in whole copies, a mix takes of every document.

    Targets are those of source_targets. Entropy balancing finds the document
    rates that stay closest to 1, in the sense of relative entropy, and still
    give each source its target of words: a document's rate is the exponential
    of its source's tilt times the logarithm of its size, up to cap. Rates are
    then rounded to copies, the same in every run. With cut, one document per
    source is taken in part so that the source ends on its target.

    Returns (doc_id, source, size, source_size, target, copies, taken), a row
    per row of docs; taken is copies * size but for documents taken in part.
    Null and empty texts have size 0 and are taken once with no words. A null
    source is a source. Ids should be unique. Other columns are ignored.
    """
    named = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text"))
    sizes = cut_lineage(named.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    sources = cut_lineage(source_targets(sizes, weights, share, cap))
    n_sources = sources.count()
    known = semi_sized(sources.withColumnRenamed("source", "known_source"), n_sources)
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")
    bins = sized.where("size > 0").groupBy("number", "size").agg(F.count("*").alias("n"))
    bins = cut_lineage(bins.withColumn("x", F.log1p("size")))
    wanted = cut_lineage(_copies_by_size(bins, sources.select("number", "source_size", "target"), n_sources, cap))

    # Documents of one size are alike: in order of a hash, the first ones get the copies left over.
    # A frequent size is ranked in parts, each with its share of those copies.
    parts = F.ceil(F.col("n") / RANKED_TOGETHER)
    placed = sized.drop("target").join(semi_sized(wanted, wanted.count()), ["number", "size"], "left")
    placed = placed.withColumn("hash", F.xxhash64("doc_id")).withColumn("part", F.pmod("hash", parts))
    counted = placed.where("size > 0").groupBy("number", "size", "part").agg(F.count("*").alias("in_part"), F.first("n").alias("of"), F.first("copies").alias("all"))
    so_far = F.sum("in_part").over(Window.partitionBy("number", "size").orderBy("part"))
    spare = F.col("all") % F.col("of")
    counted = counted.withColumn("so_far", so_far).select(
        "number",
        "size",
        "part",
        (F.floor(spare * F.col("so_far") / F.col("of")) - F.floor(spare * (F.col("so_far") - F.col("in_part")) / F.col("of"))).alias("spare"),
    )
    rank = F.row_number().over(Window.partitionBy("number", "size", "part").orderBy("hash", "doc_id"))
    ranked = placed.withColumn("rank", rank).join(counted, ["number", "size", "part"], "left")
    each = F.floor(F.col("copies") / F.col("n")) + (F.col("rank") <= F.col("spare")).cast("long")
    taken = ranked.select(
        "doc_id", "source", "size", "source_size", "number", F.coalesce(each, F.lit(1)).cast("long").alias("copies")
    )
    targets = semi_sized(sources.select("number", "target"), n_sources)
    if not cut:
        whole = (F.col("copies") * F.col("size")).alias("taken")
        return taken.join(targets, "number").select("doc_id", "source", "size", "source_size", "target", "copies", whole)
    taken = cut_lineage(taken)
    missing = (
        taken.groupBy("number").agg(F.sum(F.col("copies") * F.col("size")).alias("got")).join(targets, "number")
        .select("number", F.round(F.col("target") - F.col("got")).cast("long").alias("missing"))
    )
    # The shortest document that can give or take what is missing ends the mix of its source.
    room = F.when(F.col("missing") > 0, cap * F.col("size") - F.col("copies") * F.col("size")).otherwise(F.col("copies") * F.col("size"))
    last = (
        taken.join(semi_sized(missing.where("missing <> 0"), n_sources), "number")
        .where(room >= F.abs("missing"))
        .groupBy("number", "missing")
        .agg(F.min_by("doc_id", F.struct("size", "doc_id")).alias("last_id"))
    )
    ended = taken.join(targets, "number").join(semi_sized(last, n_sources), "number", "left")
    extra = F.when(F.col("doc_id") == F.col("last_id"), F.col("missing")).otherwise(0)
    return ended.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size") + extra).alias("taken")
    )
