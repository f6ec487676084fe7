"""Packing as an exact round trip to the tokenizer's ids."""

import os

import numpy as np
from tokenizers import Tokenizer

from velocast.llm.packing import SumOfSquaresPacker, pack_documents

# The last two hold more white space than a look-ahead can take in.
ODD = [None, "", " ", "a  b \n c", "<|endoftext|> 𝛼é\u00a0x", "a <|endoftext|> b", "a  <|endoftext|><|endoftext|>\n <|endoftext|", "word " * 5000, "\n\n\tx's I'll 123,456", "A b", "A b", " " * 1_000_000 + "x", "\n" * 12_001 + "<|endoftext|>" + " \n" * 9_000]


def test_every_id_lies_in_one_piece(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").limit(200)
    odd = spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    docs = documents.unionByName(odd).cache()
    pieces = pack_documents(docs, length=256).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in docs.collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [np.frombuffer(piece, "<u4") for piece in own.ids]
        assert own.start.tolist() == [0, *np.cumsum([len(i) for i in ids])[:-1]]
        assert np.concatenate(ids).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert set(own.doc_tokens) == {sum(map(len, ids))}
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        lengths = sequence.ids.map(len).to_numpy() // 4
        assert sequence.offset.tolist() == [0, *np.cumsum(lengths)[:-1]]
        assert lengths.sum() <= 256 and lengths.sum() & (lengths.sum() - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_placement_minimises_the_sum_of_squares():
    rng = np.random.default_rng(1)
    packer = SumOfSquaresPacker(64)
    for i in range(500):
        size = int(rng.integers(1, 64))
        levels = {0} | {h for h in range(1, 65 - size) if packer.counts[h]}

        def after(level, size=size):
            counts = packer.counts.copy()
            counts[level] -= bool(level)
            counts[level + size] += level + size < 64
            return int((counts**2).sum())

        least = min(after(level) for level in levels)
        packer.add(i, np.zeros(size, "<u4"))
        assert (packer.counts**2).sum() == least
