"""Headed trip CSV files to landed rows.

Files may use different header layouts (column order, letter case, alias
names). Each file's cells are mapped by its own header, so files with different
layouts never misalign. Output has the landed row shape: ``source_file``,
``line_no`` and every known cell as a string; a cell is NULL when its column is
absent from the file's header or the record ends before it, and ``""`` when
present but empty.

Files on disk are read in splits, so one large file keeps many tasks busy. Only
the quotes before a split tell whether it starts within a quoted cell, and only the
lines before it give its line numbers; both come from counts per split.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velocast.sources.store import cut_lineage, file_system

# Cells of a landed trip row, in the order they are stored.
TRIP_CELLS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "start_station_code", "end_station_name", "end_station_id", "end_station_code", "start_lat", "start_lng",
    "start_latitude", "start_longitude", "end_lat", "end_lng", "end_latitude", "end_longitude", "member_casual",
]
LANDED_SCHEMA = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in TRIP_CELLS)
# Rows handed to Spark at a time.
BATCH_ROWS = 20_000


def csv_source(path: str) -> str:
    """A file as given; a folder as every ``*.csv`` directly inside it."""
    return path if path.endswith(".csv") else f"{path.rstrip('/')}/*.csv"


def scan_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows from one headed CSV file or a folder of them.

    A folder without CSV files gives a warning and no rows.
    """
    source = csv_source(path)
    fs, pattern = file_system(spark, source)
    if not fs.globStatus(pattern):
        warnings.warn(f"no CSV files in {path}", stacklevel=2)
        return spark.createDataFrame([], LANDED_SCHEMA)
    return scan_files(spark, [source])


# ---- records and cells -------------------------------------------------------

# A cell: its quoted part, what follows unquoted, and the comma after it.
CELL = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"?)?([^,]*)(,|\Z)')


def split_cells(record: str) -> list[str]:
    """The cells of a record as written, without the quotes around them."""
    if '"' not in record:
        return record.split(",")
    cells, at, comma = [], 0, ","
    while comma:
        cell = CELL.match(record, at)
        quoted, plain, comma = cell.groups()
        cells.append((quoted or "").replace('""', '"') + plain)
        at = cell.end()
    return cells


def join_lines(lines: Iterable[str], first: int) -> Iterator[tuple[int, str, bool]]:
    """Records of one or more lines: (number of the first line, text, whether it is complete).

    A record goes on to the next line while a quote is open; only the last one may
    be incomplete. Lines end in LF, already taken off, or CRLF. Empty lines give none.
    """
    held: list[str] = []
    odd = False
    for number, line in enumerate(lines, first):
        if not held:
            start = number
        held.append(line)
        odd ^= line.count('"') % 2 == 1
        if not odd:
            record = "\n".join(held).removesuffix("\r")
            held = []
            if record:
                yield start, record, True
    if held:
        yield start, "\n".join(held), False


def cell_places(header: str) -> list[int]:
    """Where each known cell stands in a file's records; -1 if the file lacks it."""
    names = [name.strip("\ufeff \t\r\n").lower() for name in split_cells(header)]
    return [names.index(name) if name in names else -1 for name in TRIP_CELLS]


class LandedRows:
    """Collects landed rows into Arrow batches."""

    names = ("source_file", "line_no", *TRIP_CELLS)
    types = (pa.string(), pa.int64(), *[pa.string()] * len(TRIP_CELLS))

    def __init__(self) -> None:
        self.rows: list[tuple] = []

    def add(self, path: str, line_no: int, record: str, places: Sequence[int]) -> None:
        cells = split_cells(record)
        self.rows.append((path, line_no, *(cells[i] if 0 <= i < len(cells) else None for i in places)))

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows, strict=True) if self.rows else [[]] * len(self.names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, self.types, strict=True)], names=self.names)


# ---- texts held in a table ---------------------------------------------------


def landed_rows(files: DataFrame) -> DataFrame:
    """Landed rows from whole headed CSV files: columns (path, content)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = LandedRows()
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                header, _, rest = (content or "").partition("\n")
                places = cell_places(header)
                for line_no, record, _ in join_lines(rest.split("\n"), 2):
                    out.add(path, line_no, record, places)
                    if len(out.rows) >= BATCH_ROWS:
                        yield out.take()
        yield out.take()

    return files.select("path", "content").mapInArrow(parse, LANDED_SCHEMA)


# ---- files read in splits ----------------------------------------------------

SPLIT = ["path", "block"]


def _splits(lines: DataFrame) -> DataFrame:
    """Per split: the number of its first line, whether it starts or ends within quotes, and its file's cell places.

    There is one row per split that Spark plans.
    """

    @F.arrow_udf("array<int>")
    def places(headers: pa.Array) -> pa.Array:
        return pa.array([None if h is None else cell_places(h) for h in headers.to_pylist()], pa.list_(pa.int32()))

    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.withColumns({"quotes": quotes, "at": F.monotonically_increasing_id()}).groupBy(*SPLIT).agg(
        F.count("*").alias("n"), F.sum("quotes").alias("q"), F.min_by("value", "at").alias("top")
    )
    counted = counted.withColumn("top", F.when(F.col("block") == 0, F.col("top")))
    so_far = Window.partitionBy("path").orderBy("block")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.sum("q").over(so_far) % 2 == 1
    return counted.select(
        *SPLIT, (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1).alias("first"),
        (F.coalesce(F.sum("q").over(before), F.lit(0)) % 2 == 1).alias("starts_inside"), inside.alias("ends_inside"),
        F.first("top").over(so_far).alias("header"),
    ).withColumn("places", places("header")).drop("header")


def _split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Iterator[str]]]:
    """Each split's description with its lines, streamed in file order."""
    def rows() -> Iterator[tuple[tuple, dict, str]]:
        for batch in batches:
            keys = zip(batch.column("path").to_pylist(), batch.column("block").to_pylist(), strict=True)
            about = batch.select(["path", "first", "starts_inside", "places"])
            now, described = None, {}
            for i, (key, line) in enumerate(zip(keys, batch.column("value").to_pylist(), strict=True)):
                if key != now:
                    now, described = key, about.slice(i, 1).to_pylist()[0]
                yield key, described, line

    for _, group in groupby(rows(), key=lambda row: row[0]):
        _, about, line = next(group)
        yield about, (text for part in ([line], (row[2] for row in group)) for text in part)


def _in_split(about: dict, lines: Iterator[str]) -> tuple[list[str], int, Iterator[str]]:
    """The lines that end a record of an earlier split, the number of the line after them, and the other lines."""
    head: list[str] = []
    inside = about["starts_inside"]
    while inside and (line := next(lines, None)) is not None:
        head.append(line)
        inside = line.count('"') % 2 == 0
    return head, about["first"] + len(head), lines


def scan_files(spark: SparkSession, sources: list[str]) -> DataFrame:
    """Landed rows of CSV files, each read by as many tasks as it has splits.

    A record that runs over the border of two splits is put together from its parts.
    """
    lines = spark.read.option("lineSep", "\n").text(sources).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    splits = cut_lineage(_splits(lines))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = LandedRows()
        for about, own in _split_lines(batches):
            _, first, rest = _in_split(about, own)
            for line_no, record, complete in join_lines(rest, first):
                if complete and line_no > 1:
                    out.add(about["path"], line_no, record, about["places"])
                if len(out.rows) >= BATCH_ROWS:
                    yield out.take()
        yield out.take()

    def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for about, own in _split_lines(batches):
            head, first, rest = _in_split(about, own)
            parts = [(about["first"], False, "\n".join(head))] if head else []
            parts += [(n, True, record) for n, record, complete in join_lines(rest, first) if not complete]
            rows = [{"path": about["path"], "line_no": n, "starts": s, "text": t, "places": about["places"]} for n, s, t in parts]
            yield pa.RecordBatch.from_pylist(rows, schema)

    def parse_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = LandedRows()
        for batch in batches:
            for row in batch.to_pylist():
                out.add(row["path"], row["line_no"], row["text"].removesuffix("\r"), row["places"])
            yield out.take()

    # A join by broadcast leaves a split's lines in one task and in order.
    whole = lines.join(F.broadcast(splits), SPLIT).mapInArrow(parse, LANDED_SCHEMA)
    cut = splits.where("starts_inside OR ends_inside")
    if cut.isEmpty():
        return whole
    schema = pa.schema([
        ("path", pa.string()), ("line_no", pa.int64()), ("starts", pa.bool_()), ("text", pa.string()), ("places", pa.list_(pa.int32())),
    ])
    parts = lines.join(F.broadcast(cut), SPLIT).mapInArrow(
        cut_parts, "path string, line_no long, starts boolean, text string, places array<int>"
    )
    in_order = Window.partitionBy("path").orderBy("line_no")
    joined = parts.withColumn("record", F.sum(F.col("starts").cast("int")).over(in_order)).groupBy("path", "record").agg(
        F.min("line_no").alias("line_no"), F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n").alias("text"),
        F.first("places").alias("places"),
    )
    return whole.unionByName(joined.where("line_no > 1").mapInArrow(parse_joined, LANDED_SCHEMA))
