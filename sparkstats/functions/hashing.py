"""The JVM ``String.hashCode`` as a Spark Column, and feature buckets built on it.

``String.hashCode`` folds ``h = 31 h + unit`` over the UTF-16 code units of the
string, wrapping to 32 bits.  ``string_hash`` calls it directly through the
``reflect`` SQL function (``java.util.Objects.hashCode``), one call per cell.
``string_hash_fold`` computes the same value with SQL only, as an
``aggregate`` over the string's code points (a code point above U+FFFF is fed
as its two surrogate units); higher-order functions are interpreted rather
than code-generated, so the fold is several times slower and serves as an
independent check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648

def string_hash_fold(col: Column | str) -> Column:
    """``String.hashCode`` of ``col`` by a SQL fold, unsigned in [0, 2**32); null hashes as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.aggregate(
        F.transform(F.split(F.coalesce(c, F.lit("")), ""), lambda ch: F.ascii(ch).cast("long")),
        F.lit(0).cast("long"),
        lambda h, cp: F.when(
            cp > 65535,
            F.pmod(
                F.pmod(h * 31 + (55296 + F.floor((cp - 65536) / 1024)), F.lit(_TWO_32)) * 31
                + (56320 + F.pmod(cp - 65536, F.lit(1024))),
                F.lit(_TWO_32),
            ),
        ).otherwise(F.pmod(h * 31 + cp, F.lit(_TWO_32))),
    )


def to_signed32(unsigned: Column) -> Column:
    """Read an unsigned 32-bit value held in a long as a signed 32-bit int (still a long)."""
    return F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)


def string_hash(col: Column | str) -> Column:
    """``String.hashCode`` of ``col`` as a signed 32-bit value (long column); null hashes as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("reflect", F.lit("java.util.Objects"), F.lit("hashCode"), F.coalesce(c, F.lit(""))).cast("long")


def string_hash_unsigned(col: Column | str) -> Column:
    """``String.hashCode`` of ``col`` as an unsigned value in [0, 2**32)."""
    return F.pmod(string_hash(col), F.lit(_TWO_32))


def feature_bucket(value: Column | str, position: Column | int, width: int = 1000) -> Column:
    """Bucket of a feature value salted by its position.

    ``|wrap32(hash(value) + position)| mod width``; the absolute value of the
    smallest 32-bit integer is read as 2**31, so buckets always lie in
    ``[0, width)``.
    """
    pos = F.lit(position) if isinstance(position, int) else position
    # One reference to the hash: Spark would evaluate the call anew for each further one.
    wrapped = F.pmod(string_hash(value) + pos + _TWO_31, F.lit(_TWO_32)) - _TWO_31
    return (F.abs(wrapped) % width).cast("int")
