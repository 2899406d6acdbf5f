"""Token ids of documents as equal-length sequences in Arrow stream files.

A file is an Arrow IPC stream.  Each record batch has ``BATCH`` sequences as two fixed-size lists,
``tokens`` (unsigned, of 16 bits where the vocabulary allows it, else 32) and ``mask`` (true for a token, false for the
padding at a file's end), so any sequence is a slice of the mapped file, without a copy.  Documents follow one another in the order
of their keys, each with an end token; an index says where each one lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkstats.llm.bpe import Cache
from sparkstats.llm.store import new_file, open_file

LENGTH = 2048
BATCH = 128
CACHED_PIECES = 600_000
# A byte-level vocabulary never joins a word with what follows it, so texts are encoded piece by piece:
# words of Latin letters with the space before them, and what else stands between spaces.  White space in runs is
# split otherwise; such texts are encoded whole.
_PIECE = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ƺ]++(?!\w)| ?[^ \n]+|\n| ")
_RUN = re.compile(r"\s\s")


class Encoder:
    """Ids of whole texts from a byte-level vocabulary file, with those of common words kept."""

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = re.compile("|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.pieces = Cache(lambda piece: self._whole(piece).tobytes(), CACHED_PIECES)  # bytes join without a loop over ids

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype)

    def encode(self, text: str) -> np.ndarray:
        if _RUN.search(text) or self.special.search(text):
            return self._whole(text)
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, _PIECE.findall(text))), self.dtype)


@lru_cache(maxsize=1)
def encoder(vocabulary_file: str) -> Encoder:
    """The encoder of a file, loaded once per Python process."""
    return Encoder(vocabulary_file)


class SequenceWriter:
    """Cuts a run of ids into sequences and writes them to a stream file."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype):
        self.length, self.dtype, self.waiting, self.size = length, dtype, [], 0
        self.schema = pa.schema({"tokens": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)})
        self.sink, self.stream = sink, pa.ipc.new_stream(sink, self.schema)

    def _write(self, tokens: np.ndarray, mask: np.ndarray) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (tokens, mask)]
        self.stream.write_batch(pa.record_batch(columns, schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= (full := BATCH * self.length):
            ids = np.concatenate(self.waiting)
            for start in range(0, len(ids) - full + 1, full):
                self._write(ids[start : start + full], np.ones(full, bool))
            self.waiting = [ids[len(ids) // full * full :]]
            self.size = len(self.waiting[0])

    def close(self) -> None:
        if self.size:
            pad = -self.size % self.length
            self._write(np.concatenate([*self.waiting, np.zeros(pad, self.dtype)]), np.repeat([True, False], [self.size, pad]))
        self.stream.close()
        self.sink.close()


class SequenceFile:
    """Random access to a stream file."""

    def __init__(self, location: str):
        batches = list(pa.ipc.open_stream(open_file(location)))
        self.tokens, self.masks = [b["tokens"].flatten().to_numpy() for b in batches], [b["mask"].flatten() for b in batches]
        self.length = batches[0].schema.field("tokens").type.list_size if batches else 0

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Tokens and mask of a sequence, as views of the file."""
        batch, at = divmod(number, BATCH)
        part = slice(at * self.length, (at + 1) * self.length)
        return self.tokens[batch][part], self.masks[batch][part]

    def run(self, start: int, count: int) -> np.ndarray:
        """``count`` tokens from position ``start`` of the file."""
        full, parts = BATCH * self.length, []
        while count:
            batch, at = divmod(start, full)
            parts.append(self.tokens[batch][at : at + count])
            start, count = start + len(parts[-1]), count - len(parts[-1])
        return np.concatenate(parts) if parts else np.array([], np.uint16)


def write_documents(docs: DataFrame, path: str, vocabulary_file: str, end_id: int, key: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Write all documents in key order below the new folder ``path``, and return their index.

    The index has ``key, file, at, start, n_tokens``: a document's place in its file and in all files together, the end
    token included in its count.  A null text counts as empty; null keys come first; repeated rows are written again.
    """
    schema = f"`{key}` {dict(docs.dtypes)[key]}, part int, file string, at long, n_tokens long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, at, writer = encoder(vocabulary_file), TaskContext.get().partitionId(), 0, None
        for batch in batches:
            if writer is None:
                location, sink = new_file(f"{path}/sequences", ".arrow")
                writer = SequenceWriter(sink, length, coder.dtype)
            counts = []
            for text in batch["text"]:
                ids = np.append(coder.encode(text.as_py() or ""), coder.dtype.type(end_id))
                writer.add(ids)
                counts.append(len(ids))
            n = np.array(counts, np.int64)
            starts = at + np.cumsum(n) - n
            at += int(n.sum())
            yield pa.record_batch(
                {key: batch["key"], "part": pa.array(np.full(len(n), part, np.int32)), "file": pa.array([location] * len(n)), "at": pa.array(starts), "n_tokens": pa.array(n)}
            )
        if writer is not None:
            writer.close()

    spark = docs.sparkSession
    ordered = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, schema).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    offsets = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return index.join(offsets, "file").select(key, "file", "at", (F.col("offset") + F.col("at")).alias("start"), "n_tokens")


def read_documents(index: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``index`` with each document's ids from the files, as little-endian unsigned 32-bit integers in a binary column."""
    schema = ", ".join(f"`{c}` {t}" for c, t in index.dtypes) + f", `{tokens_col}` binary"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        location, file = None, None
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch, tokens = whole.slice(first, 256), []
                for name, at, n in zip(*(batch[c].to_pylist() for c in ("file", "at", "n_tokens"))):
                    if name != location:
                        location, file = name, SequenceFile(name)
                    tokens.append(file.run(at, n).astype("<u4").tobytes())
                yield pa.record_batch([*batch.columns, pa.array(tokens, pa.binary())], names=[*batch.schema.names, tokens_col])

    return index.repartition("file").sortWithinPartitions("file", "at").mapInArrow(read, schema)
