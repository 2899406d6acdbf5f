"""Log-probability of documents by prediction by partial matching (PPM).

The model is a trie of byte contexts.  A byte's probability comes from the longest of
its contexts that the training texts have.  A context that has never seen the byte
escapes to the next shorter one.  Each distinct follower gives half a count of its own to
the escape; followers that the longer context has already ruled out are excluded there.
Bytes that no context has seen are equally likely.

Neither the trie nor the vocabulary has a size bound, so no task holds all of either.
Documents are dealt to blocks of about ``BLOCK`` bytes.  A block counts its distinct
sequences (a context and the byte after it) and words, and the counts of all blocks
add up.  The trie is dealt by the last two bytes of the context: such a part holds all
longer contexts that end so, and gives every sequence of the corpus its probability.
Each block gets back the values of its own sequences and words, and scores its texts
with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.text_bytes import WHITE, word_hashes
from sparkstats.sources.storage import run_dir

ORDER = 5
BLOCK = 24 << 20
WINDOW = 1 << 19
PART = 1 << 19
END = 0xFF  # no UTF-8 text has this byte
# Sequences and words share one column of keys: sequences are below WORD, words are not.
WORD = 1 << 62
END_WORD = WORD
_BETWEEN = WHITE.copy()
_BETWEEN[END] = True


class Texts:
    """Lower-cased texts as one array, each after ``ORDER`` end marks and before one of its own."""

    def __init__(self, texts: pa.ChunkedArray):
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        self.ends = np.cumsum(sizes + ORDER)
        self.data = np.full(int(sizes.sum()) + ORDER * (len(texts) + 1), END, np.uint8)
        for text, start, end in zip(texts, self.ends - sizes, self.ends):
            if start < end:
                self.data[start:end] = np.frombuffer(text.as_buffer(), np.uint8)
        self.data[self.data - np.uint8(ord("A")) < 26] |= 32  # A-Z become a-z

    def counted(self, start: int, length: int) -> np.ndarray:
        """Places within a part of the array that hold a byte of a text, or the first end mark after one."""
        text = self.data[start : start + length] != END
        text[self.ends[np.searchsorted(self.ends, start) : np.searchsorted(self.ends, start + length)] - start] = True
        return np.flatnonzero(text)

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The array in parts that end between words: first place, sequence at each place, places and hashes of words."""
        start = ORDER
        while start < len(self.data):
            end = min(start + WINDOW, len(self.data))
            while end < len(self.data) and not _BETWEEN[self.data[end - 1]]:
                end += 1
            sequence = np.zeros(end - start, np.int64)
            for back in range(ORDER, -1, -1):
                sequence = sequence << 8 | self.data[start - back : end - back]
            part = self.data[start - 1 : end]
            at, words = word_hashes(part, _BETWEEN[part])
            yield start, sequence, at + start - 1, (words >> np.uint64(2)).view(np.int64) | WORD
            start = end


def _sum_by(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys, and the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def block_counts(texts: pa.ChunkedArray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences and words of a block, and how often its training texts have each."""
    block, found = Texts(texts), [(np.array([END_WORD]), np.array([learn.sum()]))]
    for start, sequence, at, words in block.windows():
        counted = block.counted(start, len(sequence))
        for keys, places in ((sequence[counted], counted + start), (words, at)):
            found.append(_sum_by(keys, learn[np.searchsorted(block.ends, places)]))
        if sum(len(keys) for keys, _ in found) > PART + 2 * len(found[0][0]):
            found = [_sum_by(*map(np.concatenate, zip(*found)))]
    return _sum_by(*map(np.concatenate, zip(*found)))


def _values(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key in the sorted ``keys``; 0 where there is none."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class Level:
    """All contexts of one length: how often each was followed by what."""

    def __init__(self, length: int, sequences: np.ndarray, counts: np.ndarray, shorter: Level | None = None):
        self.mask = (1 << 8 * (length + 1)) - 1
        sequences, counts = _sum_by(sequences & self.mask, counts)
        self.sequences, self.counts = sequences[counts > 0], counts[counts > 0]
        self.contexts, at = np.unique(self.sequences >> 8, return_inverse=True)
        self.total = np.bincount(at, self.counts, len(self.contexts))
        self.followers = np.bincount(at, minlength=len(self.contexts))
        # How often the next shorter context was followed by what this one rules out there.
        self.excluded = np.bincount(at, shorter.count(self.sequences), len(self.contexts)) if shorter else self.total

    def count(self, sequences: np.ndarray) -> np.ndarray:
        return _values(self.sequences, self.counts, sequences & self.mask)

    def of_context(self, what: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        return _values(self.contexts, what, (sequences & self.mask) >> 8)


def log10_probabilities(sequences: np.ndarray, levels: list[Level]) -> np.ndarray:
    """PPM probability of the last byte of each sequence after the others; ``levels`` by context length, from 0."""
    result, waiting = np.zeros(len(sequences)), np.ones(len(sequences), bool)
    excluded, ruled_out = np.zeros(len(sequences)), np.zeros(len(sequences), np.int64)
    for level in reversed(levels):
        count = level.count(sequences)
        escape = level.of_context(level.followers, sequences) - ruled_out
        total = level.of_context(level.total, sequences) - excluded
        hit, miss = waiting & (count > 0), waiting & (count == 0) & (escape > 0)
        result[hit] += np.log10((count[hit] - 0.5) / total[hit])
        result[miss] += np.log10(escape[miss] / 2 / total[miss])
        waiting &= count == 0
        excluded, ruled_out = level.of_context(level.excluded, sequences), level.of_context(level.followers, sequences)
    result[waiting] -= np.log10(256 - ruled_out[waiting])
    return result


def _whole_parts(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``PART`` rows, without dividing those of one value of ``column``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= PART:
            table = pa.Table.from_batches(waiting)
            values = table[column].to_numpy()
            if cut := int(np.searchsorted(values, values[-1])):
                yield table.slice(0, cut)
                waiting = table.slice(cut).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def sequence_values(counts: DataFrame) -> DataFrame:
    """``key, value``: log10 of the probability of each sequence in ``counts`` (``key, n``)."""
    short = counts.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n")).toPandas()  # 65,536 rows at most
    first = Level(0, short["key"].to_numpy(), short["n"].to_numpy())
    second = Level(1, short["key"].to_numpy(), short["n"].to_numpy(), first)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_parts(batches, "ending"):
            keys, n, levels = part["key"].to_numpy(), part["n"].to_numpy(), [first, second]
            for length in range(2, ORDER + 1):
                levels.append(Level(length, keys, n, levels[-1]))
            yield pa.record_batch({"key": keys, "value": log10_probabilities(keys, levels)})

    ending = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    dealt = counts.select("key", "n", ending.alias("ending")).repartition("ending").sortWithinPartitions("ending")
    return dealt.mapInArrow(score, "key long, value double")


def score_documents(docs: DataFrame, learn: Column, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text under a model of the texts for which ``learn`` holds.

    Columns: ``key``; ``n_tokens``, its words and one end; ``n_known``, those that training texts have; ``train_tokens``, how
    many these have in all; ``base_score``, log10 of the text's probability if each token stood alone, with half a count
    added to each; ``score``, log10 of its probability by PPM, in bytes and with the text's end.  A-Z count as a-z.
    A null text counts as empty.  Repeated rows stay, and count each time.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "ppm")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    number = -(-size // BLOCK) or 1
    block = F.pmod(F.xxhash64(key, text_col), F.lit(number)).cast("int")
    placed = docs.select(block.alias("block"), F.col(key).alias("key"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))

    def count(group: tuple, table: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the last block has left
        keys, n = block_counts(table["text"], table["learn"].to_numpy().astype(np.int64))
        return pa.table({"block": pa.array(np.full(len(keys), group[0].as_py(), np.int32)), "key": keys, "n": n})

    placed.groupBy("block").applyInArrow(count, "block int, key long, n long").write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    blocks.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    words = counts.filter(F.col("key") >= WORD)
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    values = words.select("key", F.col("n").cast("double").alias("value")).union(sequence_values(counts.filter(F.col("key") < WORD)))

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        values = values.sort_by("key")
        known, value = values["key"].to_numpy(), values["value"].to_numpy()
        text = Texts(texts["text"])
        n_tokens, n_known, base, ppm = (np.zeros(len(texts)) for _ in range(4))
        end = _values(known, value, np.array([END_WORD]))
        for start, sequence, at, words in text.windows():
            places = text.counted(start, len(sequence))
            ppm += np.bincount(np.searchsorted(text.ends, places + start), _values(known, value, sequence[places]), len(texts))
            owner, seen = np.searchsorted(text.ends, at), _values(known, value, words)
            n_tokens += np.bincount(owner, minlength=len(texts))
            n_known += np.bincount(owner, seen > 0, len(texts))
            base += np.bincount(owner, np.log10(seen + 0.5), len(texts))
        n_tokens, n_known, base = n_tokens + 1, n_known + (end > 0), base + np.log10(end + 0.5)
        base -= n_tokens * np.log10(tokens + 0.5 * (distinct + 1))
        return pa.table(
            {key: texts["key"], "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "train_tokens": np.full(len(texts), tokens), "base_score": base, "score": ppm}
        )

    schema = f"`{key}` {dict(docs.dtypes)[key]}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    own = blocks.join(values, "key").select("block", "key", "value")
    return placed.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(score, schema)
