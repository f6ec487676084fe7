"""Fill-in-the-middle documents, arranged with a piece table.

A document is a list of pieces over buffers that are never changed: its own
text and the sentinels. Cutting splits a piece, arranging puts pieces in another
order, and hashing reads them one after the other; bytes are copied only when the
arranged text is written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The parts of each form in their order: the sentinel that leads a part, and the part's place in the text.
FORMS = {
    "psm": ((PREFIX, 0), (SUFFIX, 2), (MIDDLE, 1)),
    "spm": ((SUFFIX, 2), (PREFIX, 0), (MIDDLE, 1)),
}
PLAIN = "plain"

_ARRANGED = pa.struct([
    ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
    ("output", pa.binary()), ("output_sha256", pa.string()),
])
_ARRANGED_DDL = "n long, form string, prefix_chars long, middle_chars long, output binary, output_sha256 string"


class Piece(NamedTuple):
    """Bytes start to end of a buffer."""

    buffer: bytes
    start: int
    end: int

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]

    def chars(self) -> int:
        """Code points of the piece: all its bytes but those that continue a character."""
        data = np.frombuffer(self.buffer, np.uint8, self.end - self.start, self.start)
        return int(np.count_nonzero(data & 0xC0 != 0x80))


def cut(piece: Piece, places: Sequence[int]) -> list[Piece]:
    """Split a piece at ascending places of its buffer."""
    edges = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its sentinel."""
    return [piece for sentinel, part in FORMS[form] for piece in (Piece(sentinel, 0, len(sentinel)), parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text that make up the text it came from, in that text's order."""
    whole = Piece(output, 0, len(output))
    if form == PLAIN:
        return [whole]
    parts: dict[int, Piece] = {}
    places = [output.index(sentinel) for sentinel, _ in FORMS[form]]
    for (sentinel, part), piece in zip(FORMS[form], cut(whole, places)[1:], strict=True):
        parts[part] = piece._replace(start=piece.start + len(sentinel))
    return [parts[i] for i in sorted(parts)]


def written(pieces: Sequence[Piece]) -> bytes:
    return b"".join(piece.view() for piece in pieces)


def sha256(pieces: Sequence[Piece]) -> str:
    """The hash of what the pieces spell, without writing it out."""
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece.view())
    return digest.hexdigest()


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.r_[ends, len(text)]


class Draws(NamedTuple):
    """Four numbers drawn for a document from the hash of its id."""

    cut_a: int
    cut_b: int
    arranged: int
    order: int

    @classmethod
    def of(cls, doc_id: object, seed: int) -> Draws:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        return cls(*(int(digest[i : i + 8], 16) for i in range(0, 32, 8)))


def fill_in_middle(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 100, spm_percent: int = 50,
    seed: int = 7, name: str = "arranged",
) -> DataFrame:
    """Cut every document at two line ends and move its middle behind its suffix.

    Of all documents, percent in 100 are arranged, and of these spm_percent in
    100 with the suffix first ("spm"), the others with the prefix first ("psm").
    Cuts and form depend on seed and id alone, so reruns agree and rows with one
    id are cut alike; a null id is drawn for as an empty one. Null and empty texts,
    and texts that hold a sentinel already, stay as they are ("plain").

    Adds a struct column, name: n (lines), form, prefix_chars and middle_chars
    (code points; null if plain), output (the text's bytes as arranged) and
    output_sha256. Other columns stay, except one of the same name, which is
    replaced. An empty table gives an empty one.
    """

    def one(doc_id: object, text: bytes | None) -> dict:
        text = text or b""
        ends, draws = line_ends(text), Draws.of(doc_id, seed)
        row: dict = {"n": len(ends), "prefix_chars": None, "middle_chars": None}
        if not text or draws.arranged % 100 >= percent or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
            form, pieces = PLAIN, [Piece(text, 0, len(text))]
        else:
            units = sorted((draws.cut_a % (len(ends) + 1), draws.cut_b % (len(ends) + 1)))
            parts = cut(Piece(text, 0, len(text)), [int(ends[u - 1]) if u else 0 for u in units])
            form = "spm" if draws.order % 100 < spm_percent else "psm"
            pieces = arrange(parts, form)
            row |= {"prefix_chars": parts[0].chars(), "middle_chars": parts[1].chars()}
        return row | {"form": form, "output": written(pieces), "output_sha256": sha256(pieces)}

    @F.arrow_udf(_ARRANGED_DDL)
    def arranged(ids: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([one(i.as_py(), t.as_py()) for i, t in zip(ids, texts, strict=True)], _ARRANGED)

    return docs.withColumn(name, arranged(F.col(id_col), F.col(text_col).cast("binary")))


def restored_text(output: Column, form: Column) -> Column:
    """The bytes of the text that an arranged one came from; null where either is null."""

    @F.arrow_udf("binary")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(outputs.to_pylist(), forms.to_pylist(), strict=True)
        return pa.array([None if o is None or f is None else written(restore(o, f)) for o, f in pairs], pa.binary())

    return restored(output.cast("binary"), form)
