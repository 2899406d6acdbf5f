import random

from tokenizers import Tokenizer

from sparkstats.llm.bpe import Codec, encode_decode


def test_codec_equals_the_tokenizers_library(vocabulary):
    file = vocabulary("word_bpe_49k.json")
    ours, theirs = Codec(file), Tokenizer.from_file(file)
    random.seed(1)
    parts = ["a", "B", "Σ", "İ", "ß", "é", "́", " ", "\x1c", "\x85", " ", "\n", "\x00", "9", "½", "'s", "'ll", "'", "<|endoftext|>", "<|", "中", "🙂", "aaaaaa", "the", "ing", "!!"]
    for _ in range(5000):
        text = "".join(random.choices(parts, k=random.randint(0, 14)))
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids, text
        assert ours.decode(ids) == theirs.decode(ids, skip_special_tokens=False), text


def test_every_character_is_split_as_the_library_does(vocabulary):
    file = vocabulary("word_bpe_49k.json")
    ours, theirs = Codec(file), Tokenizer.from_file(file)
    texts = [f"a{chr(c)}b{chr(c)}{chr(c)}1" for c in range(0x32000) if not 0xD800 <= c < 0xE000]  # surrogates aren't characters
    found = theirs.encode_batch(texts, add_special_tokens=False)
    assert [t for t, e in zip(texts, found) if ours.encode(t) != e.ids] == []


def test_odd_rows(odd_docs, no_docs, vocabulary):
    file = vocabulary("word_bpe_49k.json")
    rows = encode_decode(odd_docs, file).collect()
    assert len(rows) == odd_docs.count()
    theirs = Tokenizer.from_file(file)
    for r in rows:
        assert r.token_ids == theirs.encode(r.text or "", add_special_tokens=False).ids
    assert encode_decode(encode_decode(no_docs, file), file).columns == [*no_docs.columns, "token_ids", "decoded"]
    assert encode_decode(no_docs, file).count() == 0
