import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sparkstats.llm.columns import LOWER, WORDS
from sparkstats.llm.ppm import ORDER, score_documents

TEXTS = ["the cat sat on the mat", "The cat ate\nthe rat.", "a bat and a cat", "", None, "zzz the Éclair 中文", "the cat sat on the mat"]


def _expected(texts, learn):
    """Scores by the plain definition, one byte and one token after the other."""
    followers, words = defaultdict(Counter), Counter()
    texts = [(t or "").translate(LOWER) for t in texts]
    marked = [b"\xff" * ORDER + t.encode() + b"\xff" for t in texts]
    for text, data, teaches in zip(texts, marked, learn):
        if teaches:
            words.update([*WORDS.findall(text), None])
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    followers[data[i - k : i]][data[i]] += 1
    total = sum(words.values())
    for text, data in zip(texts, marked):
        score = 0.0
        for i in range(ORDER, len(data)):
            excluded = set()
            for k in range(ORDER, -1, -1):
                left = {b: n for b, n in followers.get(data[i - k : i], {}).items() if b not in excluded}
                if not left:
                    continue
                weight = sum(left.values())
                if data[i] in left:
                    score += math.log10((left[data[i]] - 0.5) / weight)
                    break
                score += math.log10(0.5 * len(left) / weight)
                excluded |= set(left)
            else:
                score -= math.log10(256 - len(excluded))
        tokens = [*WORDS.findall(text), None]
        base = sum(math.log10((words.get(w, 0) + 0.5) / (total + 0.5 * (len(words) + 1))) for w in tokens)
        yield len(tokens), sum(w in words for w in tokens), total, base, score


def test_scores_equal_the_definition(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    got = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") != 5).collect()}
    for i, (tokens, known, total, base, score) in enumerate(_expected(TEXTS, [i != 5 for i in range(len(TEXTS))])):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (tokens, known, total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and math.isclose(r.score, score, rel_tol=1e-9)


def test_odd_rows(odd_docs, no_docs):
    rows = score_documents(odd_docs, F.col("doc_id") < 5).collect()
    assert len(rows) == odd_docs.count() and all(r.score < 0 and math.isfinite(r.base_score) for r in rows)
    assert score_documents(odd_docs, F.lit(False)).count() == odd_docs.count()
    assert score_documents(no_docs, F.lit(True)).count() == 0
