"""Line-first cleaning: rules judge each line, then the document by the text it loses.

A line with words goes when
- punctuation: it has ``LONG_LINE`` words or more and no sentence mark, or more than ``MAX_MARKED`` of its words carry
  runs of symbols or of sentence marks;
- navigation: ``|``, ``»``, ``›``, ``•`` or ``·`` stand between its words as often as ``MIN_SEPARATORS`` of them;
- boilerplate: ``MIN_BOILERPLATE`` of its words are phrases of ``BOILERPLATE``, or it repeats an earlier line of the text;
- echoes: more than ``MAX_ECHOES`` of its words only repeat the word before.

A document is rejected when it loses more than ``max_loss`` of its words that way.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.columns import WORDS, free_name, in_slices

MAX_MARKED = 0.2
MIN_SEPARATORS = 0.2
MAX_ECHOES = 0.3
LONG_LINE = 10
MIN_BOILERPLATE = 0.3

#: Phrases of web pages' own furniture in English, German, French and Spanish, in lower case.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
    "alle rechte vorbehalten",
    "allgemeine geschäftsbedingungen",
    "cookies akzeptieren",
    "newsletter abonnieren",
    "accepter les cookies",
    "conditions d'utilisation",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "aceptar cookies",
    "aviso legal",
    "política de privacidad",
    "términos y condiciones",
    "todos los derechos reservados",
)
_BOILERPLATE = re.compile("|".join(map(re.escape, BOILERPLATE)))
_SENTENCE_MARK = regex.compile(r"[\p{Sentence_Terminal}…]")  # of any script
_MARKED = re.compile(r"[#*$%&<>{}~^\\]{2}|[!?]{2}")
_SEPARATORS = re.compile(r"[|»›•·]")
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Cleaned:
    """A text without its failed lines, and how many words it had and has."""

    text: str
    words: int
    words_kept: int


def failed_rule(line: str, words: list[str]) -> str | None:
    """The first rule that a line with ``words`` fails, or None."""
    n = len(words)
    if len(_MARKED.findall(line)) > MAX_MARKED * n or n >= LONG_LINE and not _SENTENCE_MARK.search(line):
        return "punctuation"
    if len(_SEPARATORS.findall(line)) > MIN_SEPARATORS * n:
        return "navigation"
    if sum(len(phrase.split()) for phrase in _BOILERPLATE.findall(line.lower())) > MIN_BOILERPLATE * n:
        return "boilerplate"
    if sum(a == b for a, b in zip(words, words[1:])) > MAX_ECHOES * n:
        return "echoes"
    return None


def clean(text: str) -> Cleaned:
    """Apply the line rules to a whole text; lines without words stay."""
    kept, seen, total, left = [], set(), 0, 0
    for line in text.split("\n"):
        words = WORDS.findall(line)
        total += len(words)
        if words and (line in seen or failed_rule(line, words)):
            continue
        if words:
            seen.add(line)
        left += len(words)
        kept.append(line)
    return Cleaned("\n".join(kept), total, left)


def repeated_words(words: list[str], size: int = 3) -> int:
    """Number of words that lie in a window of ``size`` words found twice or more."""
    if len(words) <= size:
        return 0
    number: dict[str, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    window = ids[: len(ids) - size + 1]
    for i in range(1, size):
        # Numbered anew each time, so that the product stays below the square of the text's length.
        window = np.unique(window * len(number) + ids[i : len(ids) - size + 1 + i], return_inverse=True)[1]
    repeated = np.bincount(window)[window] > 1
    covered = np.zeros(len(ids), bool)
    for i in range(size):
        covered[i : len(ids) - size + 1 + i] |= repeated
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(lines) - len(set(lines))


MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long", "words_kept": "long", "cleaned": "string"}


def measure(text: str | None) -> tuple:
    """``MEASURES`` of a whole text; a null text counts as empty."""
    text = text or ""
    words, cleaned = WORDS.findall(text), clean(text)
    return len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words), cleaned.words_kept, cleaned.text


def clean_documents(docs: DataFrame, text_col: str = "text", max_loss: float = 0.3, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """``docs`` with ``MEASURES`` of each whole text, and two verdicts.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` of them in repeated three-word windows.
    ``kept``: not so, and the line rules took at most ``max_loss`` of the words.  ``cleaned`` is the text that they left.
    Every row stays, repeated ones too; a null or empty text has no words and isn't kept.  Columns of ``docs`` named like an
    output are replaced.
    """

    @F.arrow_udf("struct<" + ", ".join(f"{k}: {v}" for k, v in MEASURES.items()) + ">")
    def measures(texts: pa.Array) -> pa.Array:
        return in_slices(some, texts)

    def some(texts: pa.Array) -> pa.Array:
        columns = zip(*(measure(t.as_py()) for t in texts)) if len(texts) else [[] for _ in MEASURES]
        types = [pa.string() if v == "string" else pa.int64() for v in MEASURES.values()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], list(MEASURES))

    m = free_name("measures", docs)
    found = F.col(m)
    base_failed = (found["n_words"] < min_words) | (found["n_repeat_words"] > max_repeated * found["n_words"])
    lost = found["n_words"] - found["words_kept"] > max_loss * found["n_words"]
    names = {*MEASURES, "base_failed", "kept"}
    return docs.withColumn(m, measures(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c.lower() not in names],
        *[found[k].alias(k) for k in MEASURES],
        base_failed.alias("base_failed"),
        (~base_failed & ~lost).alias("kept"),
    )
