import numpy as np
from pyspark.sql import functions as F

from sparkstats.llm import classifier


def _texts(seed, n):
    """Made-up texts: good ones are plain words, bad ones carry symbols or repeat themselves."""
    rng = np.random.default_rng(seed)
    word = lambda: "".join(rng.choice(list("abdeilnorst"), rng.integers(2, 9)))
    texts, labels = [], []
    for i in range(n):
        words = [word() for _ in range(rng.integers(5, 80))]
        bad = i % 4
        texts.append(" ".join(w + "$$" for w in words) if bad == 0 else " ".join(w for w in words for _ in range(6)) if bad == 1 else " ".join(words) + ".")
        labels.append(int(bad > 1))
    return texts, np.array(labels)


def test_held_out_accuracy():
    texts, labels = _texts(1, 400)
    model = classifier.train([t.encode() for t in texts], labels)
    texts, labels = _texts(2, 400)
    assert ((model.score([t.encode() for t in texts]) >= 0.5) == labels).mean() > 0.97


def test_long_text_scores_as_its_parts():
    texts, labels = _texts(3, 100)
    model = classifier.train([t.encode() for t in texts], labels)
    part = (" ".join(texts[:8]) + " ").encode()
    once, often = model.score([part, part * (3 * classifier.BLOCK // len(part))])
    assert abs(once - often) < 0.01


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (4, 0), (5, None), (None, 1), (99, 0)], "doc_id long, quality int")
    model = classifier.fit(odd_docs, labels, "quality", F.lit(True))
    scores = {r.doc_id: r.s for r in odd_docs.select("doc_id", classifier.quality_score(model, F.col("text")).alias("s")).collect()}
    assert len(scores) == 7 and all(0 <= s <= 1 for s in scores.values())
    assert scores[2] == scores[3] == scores[5]
    untaught = classifier.fit(no_docs, labels, "quality", F.lit(True))
    assert set(untaught.score([b"", b"some text"])) == {0.5}
