import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkstats.llm import token_files


def test_encoder_equals_the_tokenizers_library(vocabulary):
    ours, theirs = (make(vocabulary("byte_bpe_50k.json")) for make in (token_files.Encoder, Tokenizer.from_file))
    random.seed(2)
    parts = ["a", "²", "3", "_", "́", "ƺ", "×", "B", " ", " ", " ", "\x1c", "\x85", "\n", "\t", "'s", "'", "<|endoftext|>", "中", "the", " ing", "...", "é"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 12)))
        assert list(ours.encode(text)) == theirs.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("length", [1, 7, 2048])
def test_documents_and_sequences_come_back(spark, odd_docs, scratch, vocabulary, length):
    file = vocabulary("byte_bpe_50k.json")
    theirs = Tokenizer.from_file(file)
    index = token_files.write_documents(odd_docs, scratch + "/t", file, end_id=0, length=length)
    rows = token_files.read_documents(index).collect()
    texts = sorted(odd_docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0))
    expected = [theirs.encode(r.text, add_special_tokens=False).ids + [0] for r in texts]
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [r.doc_id for r in texts]
    assert [list(np.frombuffer(r.tokens, "<u4")) for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    largest = max(rows, key=lambda r: r.n_tokens)
    stored = token_files.SequenceFile(largest.file)
    tokens, mask = stored.sequence(largest.at // length)
    assert len(tokens) == len(mask) == length and not tokens.flags.owndata and mask.true_count == length


def test_no_documents(spark, no_docs, scratch, vocabulary):
    index = token_files.write_documents(no_docs, scratch + "/t", vocabulary("byte_bpe_50k.json"), end_id=0)
    assert token_files.read_documents(index).count() == 0


def test_words_are_kept_as_bytes_of_their_ids(vocabulary):
    coder = token_files.Encoder(vocabulary("byte_bpe_50k.json"))
    assert coder.encode("some words").tolist() == coder.tokenizer.encode("some words", add_special_tokens=False).ids
    assert coder.pieces[" words"] == np.array(coder.tokenizer.encode(" words", add_special_tokens=False).ids, coder.dtype).tobytes()
