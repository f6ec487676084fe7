"""Token ids of whole texts."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE files of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space as the pattern above counts it, in runs too long for the pattern's look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Takes a whole text as one piece.
WHOLE = r"[\s\S]+"


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """Read a byte-level BPE file in the JSON layout of the tokenizers library."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, byte_of = spec["model"]["vocab"], _byte_of()
    added = spec.get("added_tokens", [])
    special = {token["content"]: token["id"] for token in added}
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
    made = [vocab[a + b] for a, b in merges]
    if (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec.get("normalizer") or made != sorted(made):
        raise ValueError(f"{path} is not a plain byte-level BPE file whose ids follow the order of its merges")
    if any(token.get(option) for token in added for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=4)
def encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a file, loaded once per process."""
    return load_encoding(path, pattern)


def _encode(text: str, path: str) -> list[int]:
    """Ids of a text, with long runs of white space taken out of the pattern's hands.

    The pattern makes one piece of such a run, but for its last character when more
    text follows; an added token ends the text before it.
    """
    added = tuple(encoding(path).special_tokens_set)
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end()
        end -= end < len(text) and not text.startswith(added, end)
        ids += encoding(path).encode(text[at : run.start()], allowed_special="all")
        ids += encoding(path, WHOLE).encode(text[run.start() : end], disallowed_special=())
        at = end
    return ids + encoding(path).encode(text[at:], allowed_special="all")


def token_ids(text: str | None, path: str) -> np.ndarray:
    """The ids of a whole text as little-endian unsigned 32-bit numbers; null and empty texts have none.

    An added token of the file, such as <|endoftext|>, has its own id wherever a text holds it.
    """
    return np.array(_encode(text or "", path), dtype="<u4")
