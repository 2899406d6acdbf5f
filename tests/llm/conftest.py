import os

import pytest

# Made-up rows: null and repeated ones, empty and long texts, and columns named like those that operators use inside.
ODD = [
    (1, "The same text twice.", "a", 1, "x"),
    (1, "The same text twice.", "a", 1, "x"),
    (2, None, None, None, None),
    (3, "", "b", 2, ""),
    (4, "word " * 30_000, "b", 2, "y"),
    (5, "\n\n \t\n", "c", None, "z"),
    (6, "Zoë ate 12 naïve crêpes, 中文 🙂\x00 too.", "c", 3, "z"),
    (None, "No key here.", "d", 4, "z"),
]
COLUMNS = "doc_id long, text string, source string, value long, `KEY` string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
