"""Packing of examples into sequences: exact ids, limits, little padding."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from addrweave.llm import queries
from addrweave.llm.byte_tokens import ByteTokenizer
from addrweave.llm.packing import Example, Limits, Pool, packed


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.PACKED_TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def test_ids_equal_the_tokenizers_library(definition):
    own, library = ByteTokenizer(definition), tokenizers.Tokenizer.from_str(definition)

    @settings(max_examples=300, deadline=None)
    @given(st.text() | st.text("a \n\t'sé漢<|endoftext|>1.", max_size=60))
    def same(text):
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    same()
    assert own.encode(None) == b""
    spaces = " " * 1_200_000
    assert np.frombuffer(own.encode(spaces + "x"), "<u4").tolist() == library.encode(spaces + "x", add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 70), st.integers(0, 70)), max_size=40), st.integers(1, 5), st.integers(1, 16), st.booleans())
def test_pool_keeps_every_limit_and_every_id(sizes, segments, loss, cut):
    limits, pool = Limits(16, segments, loss), Pool(Limits(16, segments, loss), cut)
    for key, (size, answer) in enumerate(sizes):
        pool.add(Example(key, b"\0\0\0\0" * size, min(size, answer)))
    seen = {key: [] for key in range(len(sizes))}
    while pool.pieces:
        pieces = pool.sequence()
        assert 0 < sum(p.length for p in pieces) <= 16 and len(pieces) <= segments and sum(p.loss() for p in pieces) <= loss
        if cut:
            assert sum(p.length for p in pieces).bit_count() == 1
        for p in pieces:
            seen[p.example.key] += range(p.start, p.start + p.length)
        if not cut:
            assert all(p.length == len(p.example.ids) // 4 for p in pieces if len(p.example.ids) <= 4 * min(16, loss))
    assert all(sorted(seen[key]) == list(range(size)) for key, (size, _) in enumerate(sizes))
    assert pool.tokens == 0 and limits == pool.limits


def test_next_example_has_the_largest_dot_product():
    pool = Pool(Limits(100, 10, 10), cut=False)
    for key, size, answer in ((0, 60, 1), (1, 50, 10), (2, 40, 9), (3, 39, 0)):
        pool.add(Example(key, b"\0\0\0\0" * size, answer))
    # With all the room free, 0.5 + 1 is the largest product. Then only the example without loss fits.
    assert [p.example.key for p in pool.sequence()] == [1, 3]
    assert [p.example.key for p in pool.sequence()] == [2, 0]


def test_odd_rows(spark):
    ids = np.arange(5000, dtype="<u4").tobytes()
    rows = spark.createDataFrame([(None, ids, 1), (7, ids[:40], 2), (7, ids[:40], 2), (8, None, 3), (9, b"", 4)], "doc_id long, ids binary, offset int")
    out = packed(rows, Limits(2048, 4, 2048)).toPandas()
    assert out.columns.tolist() == ["doc_id", "start", "length", "ids", "example_tokens", "sequence_id", "offset"]
    assert out.length.sum() == 5020
    whole = out[out.doc_id.isna()].sort_values("start")
    assert b"".join(whole.ids) == ids and set(whole.example_tokens) == {5000}
    assert packed(rows.limit(0), Limits(2048, 4, 2048)).count() == 0
    # With an answer of 10 ids, a limit on loss of 5 cuts the answer in two.
    short = packed(rows.where("doc_id = 7").limit(1), Limits(2048, 4, 5), answer=F.lit(8)).toPandas()
    assert short.length.sum() == 10 and len(set(short.sequence_id)) >= 2
    with pytest.raises(ValueError):
        packed(rows, Limits(0, 1, 1))


def test_packed_documents(spark, odd_dir, definition):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").toPandas()
    out = queries.packed_documents(spark, odd_dir).toPandas()
    library = tokenizers.Tokenizer.from_str(definition)
    texts = docs.drop_duplicates("doc_id", keep=False)
    ids = {d: np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for d, t in zip(texts.doc_id, texts.text)}
    for row in out[out.doc_id.isin(ids)].itertuples():
        assert row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(ids[row.doc_id][row.start : row.start + row.length].tobytes())
    ordered = out.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    sizes = ordered.groupby("sequence_id").length.sum()
    assert sizes.max() == 2048 and ((sizes & (sizes - 1)) == 0).all()
