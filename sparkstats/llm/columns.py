"""Column names and texts as the text operators share them."""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LOWER = str.maketrans(CAPITALS, SMALL)
# Words are runs of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD_PATTERN)


def free_name(name: str, *frames: DataFrame) -> str:
    """``name``, with underscores in front until no frame has such a column (in any case)."""
    taken = {c.lower() for df in frames for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def in_slices(make: Callable[[pa.Array], pa.Array], texts: pa.Array, rows: int = 256) -> pa.Array:
    """``make`` applied to a few texts at a time, so that its own lists stay small."""
    return pa.concat_arrays([make(texts.slice(i, rows)) for i in range(0, max(len(texts), 1), rows)])


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.translate(text, CAPITALS, SMALL)
