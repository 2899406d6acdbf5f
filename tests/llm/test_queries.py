"""The jobs over whole tables, each against a plain version of what it returns."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from sparkstats.llm import queries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def _table(spark, base, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]


def _same(result, columns, expected):
    """``result`` begins with ``columns`` and holds the ``expected`` rows, in any order."""
    assert result.columns[: len(columns)] == columns
    assert Counter(tuple(r) for r in result.select(*columns).collect()) == Counter(expected)


def _fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


def test_url_verdicts(spark, base):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

    def judged(url):
        _, scheme, rest = (url or "").partition("://")
        rest = re.split(r"[?#]", rest, maxsplit=1)[0]
        host, slash, path = rest.partition("/")
        host, path = host.translate(LOWER), slash + path
        fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        return host, path, max(fitting, key=len, default=None)

    result = queries.url_verdicts(spark, base)
    _same(result, ["page_id", "host", "path", "rule"], [(key, *judged(url)) for key, url in _table(spark, base, "pages", "page_id", "url")])
    assert result.columns[4] == "verdict"
    assert all(r.verdict == rules[r.rule] if r.rule else r.verdict in ("allow", "block") for r in result.collect())


def test_archived_payloads(spark, base):
    pages = [(key, (html or "").encode()) for key, html in _table(spark, base, "pages", "page_id", "html")]
    first = {}
    for key, payload in sorted(pages):
        first.setdefault(payload, key)
    expected = []
    for key, payload in pages:
        again = len(payload) >= 100 and first[payload] != key
        expected.append((key, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[payload] if again else None))
    _same(queries.archived_payloads(spark, base), ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"], expected)


def test_line_rule_verdicts(spark, base):
    def measured(text):
        words, text = WORDS.findall(text or ""), text or ""
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        return len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed

    result = queries.line_rule_verdicts(spark, base)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    _same(result, columns, [(key, *measured(text)) for key, text in _table(spark, base, "documents", "doc_id", "text")])
    assert result.columns[7] == "kept" and result.filter("base_failed AND kept").count() == 0 < result.filter("kept").count()


def test_token_file_digests(spark, base, vocabulary):
    ids, start, expected = Tokenizer.from_file(vocabulary("byte_bpe_50k.json")), 0, []
    for key, text in sorted(_table(spark, base, "documents", "doc_id", "text"), key=lambda r: r[0]):
        tokens = np.array(ids.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected.append((key, start, len(tokens), zlib.crc32(tokens.tobytes())))
        start += len(tokens)
    _same(queries.token_file_digests(spark, base), ["doc_id", "start", "n_tokens", "ids_crc32"], expected)


def test_encoded_documents(spark, base, vocabulary):
    codec = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    codec.no_truncation()
    codec.no_padding()
    expected = []
    for key, text in _table(spark, base, "documents", "doc_id", "text"):
        ids = codec.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), codec.decode(ids, skip_special_tokens=False))]
        expected.append((key, len(ids), *digests))
    _same(queries.encoded_documents(spark, base), ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"], expected)


def test_near_duplicate_groups(spark, base):
    def fingerprint(text):
        words = WORDS.findall((text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(key, fingerprint(text)) for key, text in _table(spark, base, "documents", "doc_id", "text")]
    smallest = {}
    for key, f in sorted(prints):
        reached, queue = {f}, [f]
        while f not in smallest and queue:
            near = {g for _, g in prints if (g ^ queue[-1]).bit_count() <= 3} - reached
            queue.pop()
            reached |= near
            queue += near
        for g in reached:
            smallest.setdefault(g, key)
    _same(queries.near_duplicate_groups(spark, base), ["doc_id", "fingerprint", "component_id"], [(key, f"{f:016x}", smallest[f]) for key, f in prints])


def test_language_model_scores(spark, base):
    docs = [(key, WORDS.findall((text or "").translate(LOWER)) + [None]) for key, text in _table(spark, base, "documents", "doc_id", "text")]
    counts = Counter(t for key, tokens in docs if _fold(key, 5) != 1 for t in tokens)
    total, distinct = sum(counts.values()), len(counts)
    expected = [(key, _fold(key, 5) == 1, len(tokens), sum(t in counts for t in tokens), total) for key, tokens in docs]
    result = queries.language_model_scores(spark, base)
    _same(result, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"], expected)
    assert result.columns[5:7] == ["base_score", "score"]
    bases = defaultdict(set)
    for key, tokens in docs:
        bases[key].add(round(float(np.log10([(counts[t] + 0.5) / (total + 0.5 * (distinct + 1)) for t in tokens]).sum()), 4))
    rows = result.collect()
    assert all(min(abs(r.base_score - b) for b in bases[r.doc_id]) < 1e-3 and r.score <= 0 for r in rows)
    # Contexts tell far more of unseen texts than the frequencies of their own bytes do.
    unseen = Counter(b for key, text in _table(spark, base, "documents", "doc_id", "text") if _fold(key, 5) == 1 for b in (text or "").translate(LOWER).encode())
    assert sum(r.score for r in rows if r.held_out) > 0.75 * sum(n * np.log10(n / unseen.total()) for n in unseen.values())


def test_quality_scores(spark, base):
    docs, labels = _table(spark, base, "documents", "doc_id"), dict(_table(spark, base, "labels", "doc_id", "quality"))
    result = queries.quality_scores(spark, base)
    _same(result, ["doc_id", "held_out"], [(key, _fold(key, 3) == 1) for (key,) in docs])
    rows = result.collect()
    assert result.columns[2:4] == ["score", "predicted"] and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(judged) >= 0.9 * len(judged)


def test_documents_without_shared_lines(spark, base):
    docs = _table(spark, base, "documents", "doc_id", "source", "text")
    sites, keeper = defaultdict(set), {}
    for key, site, text in sorted(docs, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            sites[line].add(site or "")
            keeper.setdefault(line, key)
    gone = lambda key, line: WORDS.search(line) and len(sites[line]) >= 5 and keeper[line] != key
    expected = [(key, text and "\n".join(line for line in text.split("\n") if not gone(key, line))) for key, _, text in docs]
    result = queries.documents_without_shared_lines(spark, base)
    assert Counter(tuple(r) for r in result.select("doc_id", "text").collect()) == Counter(expected)


def test_benchmark_leaks(spark, base):
    """Every whole copy of an item is found, and what is found shares a passage or its pattern."""
    plain = lambda text: " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "
    docs = {key: plain(text) for key, text in _table(spark, base, "documents", "doc_id", "text")}
    items = {key: plain(text) for key, text in _table(spark, base, "benchmark", "item_id", "text") if key is not None}
    copies = {(d, i) for i, item in items.items() if len(item.split()) >= 3 for d, text in docs.items() if item in text}
    rows = queries.benchmark_leaks(spark, base).collect()
    assert copies <= {(r.doc_id, r.item_id) for r in rows}
    pairs = lambda text: set(zip(text.split(), text.split()[1:]))
    assert all(pairs(docs[r.doc_id]) & pairs(items[r.item_id]) for r in rows)
