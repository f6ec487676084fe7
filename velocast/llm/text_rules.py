"""Quality rules: counts per text, and how far its characters and common words stray from its language's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.arrays import bind, word_hashes, words
from velocast.llm.frames import semi_sized
from velocast.sources.store import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
#: Kinds of characters whose shares are compared; all others are letters.
CHARACTER_KINDS = (SPACE, SYMBOLS, r"[A-Z]", r"[0-9]", r"[.,;:!?'\x22()\-]")
#: How many of a language's most widespread words are compared one by one; a text's other words count together.
COMMON_WORDS = 24

#: Texts with fewer words are not judged: their shares say little.
LEAST_WORDS = 50
#: Largest distance from its language's usual shares at which a text is kept. A text of
#: ordinary characters with none of its language's common words lies just above.
LARGEST_DISTANCE = 0.22


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of three words found at least twice; found must be bound."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = bind(
            placed,
            lambda p: F.filter(
                p,
                lambda v, j: F.coalesce(v["h"] == F.get(p, j - 1)["h"], F.lit(False))
                | F.coalesce(v["h"] == F.get(p, j + 1)["h"], F.lit(False)),
            ),
        )
        places = F.sort_array(F.transform(twice, lambda v: v["i"]))
        # Each window adds the words that the one before it has not covered.
        return bind(
            places,
            lambda at: F.aggregate(
                F.transform(at, lambda i, j: F.least(F.lit(3), F.coalesce(i - F.get(at, j - 1), F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, new: total + new,
            ),
        )

    # Few texts repeat anything: sorting the bare hashes first is cheap.
    return bind(
        word_hashes(found, 3),
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(F.lit(0).cast("long")),
    )


def common_words(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The words found in the most texts of each language: columns (lang, usual), the most widespread word first.

    Every text counts, and a word once a text. Ties go to the smaller word.
    """
    found = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.explode(F.array_distinct(words(F.col(text_col), SPACE + "+"))).alias("word")
    )
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    first = found.groupBy("lang", "word").count().withColumn("place", place).where(F.col("place") <= COMMON_WORDS)
    placed = F.sort_array(F.collect_list(F.struct("place", "word")))
    return first.groupBy("lang").agg(F.transform(placed, lambda p: p["word"]).alias("usual"))


def text_counts(docs: DataFrame, usual: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts of every whole text, with the shares of its character kinds and of its language's common words.

    usual is the result of common_words, small enough to be joined by lang.
    """
    text = F.coalesce("text", F.lit(""))
    kinds = [F.regexp_count(text, F.lit(kind)).cast("long") for kind in CHARACTER_KINDS]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE[1:]}"))

    def of_words(found: Column) -> Column:
        common = F.filter(found, lambda word: F.array_contains("usual", word))
        return F.struct(
            F.size(found).cast("long").alias("n_words"),
            _repeated_words(found).alias("n_repeat_words"),
            bind(
                common,
                lambda c: F.concat(
                    F.transform("usual", lambda name: F.size(F.filter(c, lambda word: word == name))),
                    F.array(F.size(found) - F.size(c)),
                ),
            ).alias("common"),
        )

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counted = own.join(usual, "lang", "left").select(
        "doc_id",
        "lang",
        F.length(text).cast("long").alias("n_chars"),
        F.array(*kinds).alias("kinds"),
        bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        bind(words(text, SPACE + "+"), of_words).alias("words"),
    )
    letters = F.col("n_chars") - F.aggregate("kinds", F.lit(0).cast("long"), lambda total, n: total + n)

    def shares(counts: Column, total: Column) -> Column:
        return F.transform(counts, lambda n: F.coalesce(F.try_divide(n.cast("double"), total), F.lit(0.0)))

    return counted.select(
        "doc_id",
        "lang",
        "words.n_words",
        (F.col("n_chars") - F.get("kinds", F.lit(0))).alias("word_chars"),
        F.get("kinds", F.lit(1)).alias("n_symbols"),
        "n_dup_lines",
        "words.n_repeat_words",
        shares(F.concat("kinds", F.array(letters)), F.col("n_chars")).alias("kinds"),
        shares(F.col("words.common"), F.col("words.n_words")).alias("common"),
    )


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 to 1; null if one is null."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    bits = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda total, b: total + b)
    return F.sqrt(F.when(bits < 0, 0.0).otherwise(bits / 2))


def apply_quality_rules(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Judge every whole text by base rules and by its distance from its language's usual shares.

    Base rules fail a text of fewer than LEAST_WORDS words, and one with more
    than half its words in repeated three-word windows. The texts they pass give
    each language its mean shares of character kinds and of common words, which
    are the language's own most widespread ones. A text is kept if the mean of
    its two Jensen-Shannon distances from these shares is at most
    LARGEST_DISTANCE.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, distance, kept), a row for every row of docs. A
    null or empty text counts zero everywhere and fails. Without a language, or
    with one of which no text passes the base rules, distance is null and base
    rules alone decide. An empty table gives an empty result. Other columns are
    ignored, whatever their names.
    """
    usual = cut_lineage(common_words(docs, text_col, lang_col))
    languages = usual.count()
    counts = cut_lineage(text_counts(docs, semi_sized(usual, languages), id_col, text_col, lang_col))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))

    def means(name: str, size: int) -> Column:
        return F.filter(F.array(*(F.avg(F.get(name, F.lit(i))) for i in range(size))), lambda mean: mean.isNotNull())

    shares = (
        counts.where(~failed & F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(means("kinds", len(CHARACTER_KINDS) + 1).alias("usual_kinds"), means("common", COMMON_WORDS + 1).alias("usual_common"))
    )
    distance = (divergence(F.col("kinds"), F.col("usual_kinds")) + divergence(F.col("common"), F.col("usual_common"))) / 2
    judged = counts.join(semi_sized(shares, languages), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), distance.alias("distance"),
    )
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= LARGEST_DISTANCE, F.lit(True)))
