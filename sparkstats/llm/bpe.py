"""Byte-pair encoding and decoding of document texts.

A word's symbols form a doubly linked list.  Every adjacent pair that has a
merge rank waits in a priority queue; the lowest rank merges first, the leftmost
on ties.  An entry whose symbols have changed since it was queued is stale and is
skipped.  Decoding joins the vocabulary strings of the ids.

The vocabulary file has the layout of the ``tokenizers`` library: merges, a
vocabulary, an end-of-word suffix, special tokens, and a normaliser that
lower-cases NFC text and drops white space.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from sparkstats.llm.columns import free_name, in_slices

CACHED_WORDS = 300_000
GONE = -1


@lru_cache(maxsize=1)
def word_pattern() -> re.Pattern:
    """Contractions, runs of letters, single digits, runs of other visible characters.

    Libraries follow different versions of Unicode, so that a rare letter of one is a symbol of another.  Vocabularies are made for the
    letters, digits and white space of ``tokenizers``, which are asked for here.
    """
    assigned = "".join(regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]+", "".join(map(chr, range(sys.maxunicode + 1)))))

    def members(kind: str) -> str:
        found = pre_tokenizers.Split(Regex(kind + "+"), "removed", invert=True).pre_tokenize_str(assigned)
        codes = [ord(c) for run, _ in found for c in run]
        starts = [c for before, c in zip([GONE, *codes], codes) if c != before + 1 or before == GONE]
        ends = [c for c, after in zip(codes, [*codes[1:], GONE]) if after != c + 1]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends))

    letters, digits, spaces = map(members, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^{spaces}{letters}{digits}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each of the 256 bytes in a byte-level vocabulary."""
    plain = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    moved = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(moved)) for b in range(256)]


class Merges:
    """Merge rules in the order of their ranks: the ids of the two symbols, and of the symbol they make."""

    def __init__(self, rules: Iterable[tuple[int, int, int]]):
        self.rules = list(rules)
        self.rank = {(left, right): rank for rank, (left, right, _) in enumerate(self.rules)}

    def apply(self, symbol: list[int]) -> list[int]:
        """``symbol`` after all merges, lowest rank first."""
        n, rank_of, rules, pop, push = len(symbol), self.rank.get, self.rules, heapq.heappop, heapq.heappush
        # A queue entry is rank * n + position: equal ranks come from left to right.
        queue = [rank * n + i for i, pair in enumerate(zip(symbol, symbol[1:])) if (rank := rank_of(pair)) is not None]
        if not queue:
            return symbol
        heapq.heapify(queue)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        while queue:
            rank, i = divmod(pop(queue), n)
            left, right, merged = rules[rank]
            j = after[i]
            if symbol[i] != left or j == n or symbol[j] != right:
                continue  # stale: one of the two has merged with another neighbour
            symbol[i], symbol[j] = merged, GONE
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of((merged, symbol[k]))) is not None:
                    push(queue, rank * n + i)
            h = before[i]
            if h >= 0 and (rank := rank_of((symbol[h], merged))) is not None:
                push(queue, rank * n + h)
        return [s for s in symbol if s != GONE]


class Cache(dict):
    """A dictionary that computes missing values, and starts anew when it holds ``size`` of them."""

    def __init__(self, compute: Callable, size: int):
        self.compute, self.size = compute, size

    def __missing__(self, key):
        if len(self) >= self.size:
            self.clear()
        self[key] = value = self.compute(key)
        return value


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        ids = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = Merges((ids[a], ids[b], ids[a + b]) for a, b in pairs)
        suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in chain(ids.items(), self.special.items())}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.inner = [ids[s] for s in byte_symbols()]
        self.final = [ids[s + suffix] for s in byte_symbols()]
        self.split_words = word_pattern().findall
        self.normal = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]).normalize_str
        self.words = Cache(self._word, CACHED_WORDS)
        self.chunks = Cache(self._chunk, CACHED_WORDS)

    def _word(self, word: str) -> tuple[int, ...]:
        *first, last = word.encode("utf-8")
        return tuple(self.merges.apply([*map(self.inner.__getitem__, first), self.final[last]]))

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.words.__getitem__, self.split_words(chunk))))

    def _plain(self, text: str) -> list[int]:
        text = text.lower() if text.isascii() else self.normal(text)
        return list(chain.from_iterable(map(self.chunks.__getitem__, text.replace("\n", " ").split(" "))))

    def encode(self, text: str | None) -> list[int]:
        """Token ids of ``text``; the strings of special tokens become their ids."""
        text = text or ""
        if self.split_special is None or "<|" not in text:
            return self._plain(text)
        parts = self.split_special.split(text)
        return list(chain.from_iterable([self.special[p]] if p in self.special else self._plain(p) for p in parts))

    def decode(self, ids: list[int]) -> str:
        """Vocabulary strings of ``ids``, joined by a space."""
        return " ".join(map(self.strings.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(vocabulary_file: str) -> Codec:
    """The codec of a file, loaded once per Python process."""
    return Codec(vocabulary_file)


def encode_decode(docs: DataFrame, vocabulary_file: str, text_col: str = "text", ids_col: str = "token_ids", decoded_col: str = "decoded") -> DataFrame:
    """``docs`` with the token ids of each whole text and the text decoded from them.

    A null or empty text has no tokens and decodes to an empty string.  Every row
    is kept, repeated ones too.  Columns of ``docs`` named like an output are replaced.
    Every node must be able to read ``vocabulary_file``.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def both(texts: pa.Array) -> pa.Array:
        return in_slices(some, texts)

    def some(texts: pa.Array) -> pa.Array:
        c = codec(vocabulary_file)
        ids = [c.encode(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), pa.array(map(c.decode, ids), pa.string())], ["ids", "decoded"])

    coded = free_name("coded", docs)
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (ids_col.lower(), decoded_col.lower())]
    return docs.withColumn(coded, both(F.col(text_col))).select(*kept, F.col(coded)["ids"].alias(ids_col), F.col(coded)["decoded"].alias(decoded_col))
