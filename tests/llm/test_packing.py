import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkstats.llm import packing, queries


def check_sequences(rows, capacity):
    """Pieces fill their sequences from 0 without gaps; returns the number of sequences."""
    held = {}
    for sequence, offset, length in rows:
        held.setdefault(sequence, []).append((offset, length))
    for pieces in held.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    return len(held)


def test_documents_are_whole_and_tightly_packed(spark, data_root, vocabulary):
    base = f"{data_root}/sf0.01"
    ids = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    pieces = {}
    rows = queries.packed_documents(spark, base).collect()
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    assert len(pieces) == len(docs)
    total = 0
    for d in docs:
        tokens = np.array(ids.encode(d.text or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(tokens)
        mine = sorted(pieces[d.doc_id], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(tokens) // 2048))) and sum(r.length for r in mine) == len(tokens)
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(tokens[r.start : r.start + r.length].tobytes())
            assert r.length == 2048 or r.piece == r.start == 0
    assert check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 2048) <= -(-total // 2048) + 1


def test_blocks_leave_little_room(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 200)
    random.seed(2)
    lengths = [random.choice([random.randint(1, 100), random.randint(1, 40), 100]) for _ in range(3000)]
    got = packing.pack(spark.createDataFrame([(n, "x") for n in lengths], "length int, OFFSET string"), capacity=100)
    assert got.columns == ["length", "sequence_id", "offset"]
    rows = got.collect()
    assert sorted(r.length for r in rows) == sorted(lengths)
    assert check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 100) <= -(-sum(lengths) // 100) + 3


def test_evolution_beats_best_fit(spark):
    # Triples that fill a sequence exactly: best-fit needs more sequences than there are triples.
    rng = np.random.default_rng(7)
    first, second = rng.integers(250, 400, 80), rng.integers(250, 400, 80)
    lengths = np.concatenate([first, second, 1000 - first - second])
    start = np.array(packing.best_fit(lengths, [], 1000))
    best = packing.evolve(lengths, [start], 1000, np.random.default_rng(0))
    assert packing.fills(lengths, best).max() <= 1000 and (np.bincount(best) > 0).all()
    assert packing.fitness(lengths, best) > packing.fitness(lengths, start)
    rows = packing.pack(spark.createDataFrame([(int(n),) for n in lengths], "length int"), capacity=1000).collect()
    assert len(rows) == 240 and check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 1000) <= start.max() + 1


def test_odd_rows(spark, odd_docs, no_docs, vocabulary):
    file = vocabulary("byte_bpe_50k.json")
    rows = packing.pack(packing.cut_documents(odd_docs, file, 0)).collect()
    assert sorted(str(r.doc_id) for r in rows if not r.piece) == sorted(str(r.doc_id) for r in odd_docs.collect())
    check_sequences([(r.sequence_id, r.offset, r.length) for r in rows], 2048)
    assert packing.pack(packing.cut_documents(no_docs, file, 0)).collect() == []
    with pytest.raises(Exception, match="length"):
        packing.pack(spark.createDataFrame([(0,), (5,)], "length int"), capacity=4).collect()
