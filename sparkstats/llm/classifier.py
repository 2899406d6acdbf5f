"""Document quality classifier on supervised subword embeddings.

Every word and every character n-gram of 3 and 4 bytes within a word, its
boundaries included, hashes to one learned vector; a pair of equal words at most
four apart has one too, whatever the word.  A document is the average of its vectors; a linear layer with softmax output gives the probability of the
label.  Both are trained together by stochastic gradient descent in numpy, on a
bounded sample of the labelled rows.

The output layer is linear, so a trained model reduces to one number for each
vector; scoring a text averages these numbers over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.columns import free_name, in_slices
from sparkstats.llm.text_bytes import FACTOR, WHITE, word_hashes

BITS = 18  # 2**BITS vectors; number 0 stands for "no feature here"
NGRAMS = (3, 4)
ECHOES = 4
BLOCK = 1 << 20


def blocks(texts: list[bytes]) -> Iterator[tuple[list[int], list[int], np.ndarray]]:
    """Whole texts in blocks of about ``BLOCK`` bytes: text numbers, where each begins, and the bytes.

    Texts are separated by a space.  A longer text continues in the next block, cut at a space where it has one.
    """
    owners: list[int] = []
    pieces: list[bytes] = []
    size = 0

    def block():
        starts = np.cumsum([0, *(len(p) + 1 for p in pieces[:-1])])
        return owners, starts, np.frombuffer(b" " + b" ".join(pieces) + b" " * max(NGRAMS), np.uint8)

    for k, text in enumerate(texts):
        while True:
            cut = len(text) if len(text) <= BLOCK else text.rfind(b" ", 1, BLOCK) if b" " in text[1:BLOCK] else BLOCK
            owners.append(k)
            pieces.append(text[:cut])
            size += cut
            text = text[cut:]
            if size >= BLOCK:
                yield block()
                owners, pieces, size = [], [], 0
            if not text:
                break
    if pieces:
        yield block()


def features(data: np.ndarray) -> Iterator[np.ndarray]:
    """For words, repeated words, then each n-gram length: the feature that begins at each byte, or 0.

    ``data`` begins and ends with a space.
    """
    white = WHITE[data]
    shift = np.uint64(64 - BITS)
    starts, hashes = word_hashes(data, white)
    words = np.zeros(len(data), np.int32)
    words[starts] = np.maximum(hashes >> shift, np.uint64(ECHOES + 1))
    yield words
    # A word that repeats one of the last few has a feature of its own, whatever the word.
    for back in range(1, ECHOES + 1):
        echo = np.zeros(len(data), np.int32)
        echo[starts[back:]] = np.where(hashes[back:] == hashes[:-back], back, 0)
        yield echo
    data = np.where(white, np.uint8(32), data).astype(np.uint64)
    for n in NGRAMS:
        gram, within = data[: len(data) - n + 1].copy(), np.ones(len(data) - n + 1, bool)
        for i in range(1, n):
            gram = gram << np.uint64(8) | data[i : len(data) - n + 1 + i]
            if i < n - 1:
                within &= ~white[i : len(data) - n + 1 + i]
        found = np.zeros(len(data), np.int32)
        found[: len(gram)] = np.where(within, np.maximum(((gram + np.uint64(n << 40)) * FACTOR) >> shift, np.uint64(ECHOES + 1)), 0)
        yield found


@dataclass(frozen=True)
class Model:
    """One number for each feature (the difference of the two outputs), and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; a text without words gets the one of the bias."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for owners, starts, data in blocks(texts):
            value, number = np.zeros(len(data), np.float32), np.zeros(len(data), np.int32)
            for found in features(data):
                value += self.weights[found]
                number += found > 0
            np.add.at(total, owners, np.add.reduceat(value, starts, dtype=np.float64))
            np.add.at(count, owners, np.add.reduceat(number, starts))
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + self.bias, -500, 500)))


def bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and the share of each."""
    found = np.concatenate([f[f > 0] for _, _, data in blocks([text]) for f in features(data)])
    ids, counts = np.unique(found, return_counts=True)
    return ids, (counts / max(len(found), 1)).astype(np.float32)


def train(texts: list[bytes], labels: np.ndarray, dim: int = 16, epochs: int = 8, rate: float = 0.5, seed: int = 7) -> Model:
    """Fit vectors and output layer, one document at a time, with a linearly falling learning rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    output, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    bags = [bag(t) for t in texts]
    steps, step = epochs * len(bags), 0
    for _ in range(epochs):
        for k in rng.permutation(len(bags)):
            ids, share = bags[k]
            if not len(ids):
                continue
            lr = rate * (1 - step / steps)
            step += 1
            rows = vectors[ids]
            hidden = share @ rows
            z = np.exp((logit := hidden @ output + bias) - logit.max())
            error = z / z.sum()
            error[int(labels[k])] -= 1
            back = output @ error
            output -= lr * np.outer(hidden, error)
            bias -= lr * 0.1 * error
            # The steps of a text's features add up to one step of their average, however many they are.
            vectors[ids] = rows - lr * np.outer(share / (share @ share), back)
    weights = vectors @ (output[:, 1] - output[:, 0])
    weights[0] = 0
    return Model(weights.astype(np.float32), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, label_col: str, may_learn: Column, key: str = "doc_id", text_col: str = "text", max_rows: int = 4000) -> Model:
    """Train on at most ``max_rows`` labelled documents, those first in the order of their keys' hashes.

    ``may_learn`` is a condition on ``key``.  Rows with a null key, label or text teach nothing; without any labelled
    row, every score is one half.
    """
    label = free_name("label", docs)
    chosen = (
        labels.filter(may_learn & F.col(key).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(key)
        .agg(F.max(label_col).cast("int").alias(label))
        .orderBy(F.xxhash64(key), key)
        .limit(max_rows)
    )
    rows = docs.join(F.broadcast(chosen), key).filter(F.col(text_col).isNotNull()).groupBy(key).agg(F.min(text_col).alias("text"), F.max(label).alias("label"))
    sample = rows.orderBy(key).select("text", "label").toArrow()
    return train(sample["text"].cast(pa.binary()).to_pylist(), sample["label"].to_numpy())


def quality_score(model: Model, text: Column) -> Column:
    """Probability of label 1 of each whole text; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return in_slices(some, texts)

    def some(texts: pa.Array) -> pa.Array:
        return pa.array(model.score([t or b"" for t in texts.cast(pa.binary()).to_pylist()]))

    return score(text)
