"""Packing: every token once, gapless sequences, few of them, the ids of the tokenizer."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from unifeed.llm import packing, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_place(lengths, capacity):
    """The same rule written out: try every open sequence and count the squares anew."""
    rooms, found = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        squares = {}
        for at, room in enumerate(rooms):
            if room >= lengths[i]:
                left = [r - lengths[i] if j == at else r for j, r in enumerate(rooms)]
                squares.setdefault((sum(left.count(r) ** 2 for r in set(left) if r), room), at)
        if squares:
            at = squares[min(squares)]
        else:
            rooms.append(capacity)
            at = len(rooms) - 1
        found[i] = rooms[at]
        rooms[at] -= lengths[i]
    return [capacity - found[i] for i in range(len(lengths))], len(rooms)


def test_places_as_the_written_out_rule():
    rng = np.random.default_rng(5)
    for n, capacity in ((1, 5), (40, 8), (60, 30), (80, 100)):
        lengths = rng.integers(1, capacity, n)
        sequence, offset = packing.place(lengths, capacity)
        offsets, count = plain_place(lengths.tolist(), capacity)
        assert sequence.max() + 1 == count
        assert sorted(zip(lengths.tolist(), offset.tolist())) == sorted(zip(lengths.tolist(), offsets))


def check(packed, texts, capacity):
    """``texts``: (id, text) rows. Every token is in one piece, and sequences have neither gaps nor overlaps."""
    tokenizer = Tokenizer.from_file(PATH)
    want = sorted((i or -1, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts)
    pieces, rows = {}, [r.asDict() for r in packed.collect()]
    for r in rows:
        pieces.setdefault(r["doc_id"] or -1, []).append(r)
    cut = []
    for i, ids in want:
        first = (len(ids) - 1) % capacity + 1
        for n, start in enumerate([0, *range(first, len(ids), capacity)]):
            part = ids[start : start + capacity if n else first]
            cut.append((i, n, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert sorted((r["doc_id"] or -1, r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(cut)
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert filled.get(r["sequence_id"], 0) == r["offset"]
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values(), default=0) <= capacity
    return len(filled), sum(filled.values())


def test_odd_documents(spark):
    # Made-up texts: null, empty, a special string, long runs that one tokenizer library refuses, repeated rows.
    texts = [(1, None), (2, ""), (3, "a <|endoftext|> b"), (4, " " * 300_000), (5, "x" * 5_000), (6, "Häuser, 東京 🙂"),
             (7, "one two"), (7, "one two"), (None, "no id"), (8, "word " * 63), (9, "word " * 64)]
    rows = [(i, t, "clash", 1) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, part int")
    check(packing.pack(docs, PATH, capacity=64), texts, 64)
    assert packing.pack(docs.limit(0), PATH).collect() == []


def test_sequences_hold_the_ids(spark):
    docs = spark.createDataFrame([(i, "some words of text " * i) for i in range(1, 30)], "doc_id long, text string")
    packed = packing.pack(docs, PATH, capacity=50, with_ids=True, together=10)
    whole = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    for r in packed.collect():
        assert whole[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"]
    assert sum(map(len, whole.values())) == packed.agg({"length": "sum"}).first()[0]


@pytest.mark.parametrize("size", ["odd", "sf0.01"])
def test_documents_fill_their_sequences(spark, data_root, size):
    texts = [tuple(r) for r in spark.read.parquet(f"{data_root}/{size}/documents.parquet").select("doc_id", "text").collect()]
    count, tokens = check(queries.packed_documents(spark, f"{data_root}/{size}"), texts, 1024)
    assert count <= 1.01 * tokens / 1024 + 2
