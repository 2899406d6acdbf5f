import pytest

from sparkstats.operators.clicks import CLICK_LOG_COLUMNS
from sparkstats.plans import feeds
from sparkstats.sources.text import numbered_lines

HEADER = ",".join(CLICK_LOG_COLUMNS)


def _record(click):
    return ",".join(["1", click, *["x"] * 12])


# Made-up files joined into one: a part without a header, an empty file, a byte-order mark, and lines that aren't records.
LINES = [_record("1"), "", HEADER, HEADER, _record("1"), _record("0"), "junk", _record('"1"'), "", "﻿" + HEADER, *[_record("1"), "a,b"] * 500, "é\r"]


@pytest.mark.parametrize("split_bytes", [700, 1 << 20])
def test_numbers_do_not_depend_on_splits(spark, scratch, split_bytes):
    for name, lines in (("a.txt", LINES), ("b.txt", LINES[::-1])):
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(f"{line}\n" for line in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    got = {}
    for r in numbered_lines(spark, scratch).collect():
        got.setdefault(r.file_name.rpartition("/")[2], {})[r.line_no] = r.line
    sections = sorted(map(tuple, feeds.joined_feed_sections(spark, f"{scratch}/a.txt").collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {"a.txt": dict(enumerate(LINES)), "b.txt": dict(enumerate(LINES[::-1]))}
    assert sections == [(0, 2, 1, 1, 0, 1), (2, 1, 0, 0, 0, 0), (3, 6, 3, 2, 1, 1), (9, 1002, 500, 500, 501, 0)]
