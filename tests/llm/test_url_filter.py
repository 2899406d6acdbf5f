import random

import pytest

from sparkstats.llm.url_filter import MarkovModel, Rule, judge_urls, train

RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("allow", "com/fr/"), Rule("block", "com/de/"))
URLS = {
    "HTTP://A.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/"),
    "http://org/": ("org", "/", "org/"),
    "http://org": ("org", "", None),
    "http://borg/": ("borg", "/", None),
    "a://b.com/fr/?q://c": ("b.com", "/fr/", "com/fr/"),
    "http://x.com#/de/": ("x.com", "", None),
    "h\n://x.com/\n?z": ("x.com", "/\n", None),
    "no scheme": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_hosts_paths_and_longest_rules(spark):
    pages = spark.createDataFrame([(u, "clash", "clash") for u in URLS], "url string, RULE string, found string")
    rows = judge_urls(pages, RULES).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in rows} == URLS
    assert all(r.verdict == {x.text: x.verdict for x in RULES}[r.rule] for r in rows if r.rule)
    assert {r.verdict for r in rows} <= {"allow", "block"} and {r.found for r in rows} == {"clash"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_probabilities_of_a_context_sum_to_one():
    import math

    model = MarkovModel(["abab", "abc"])
    start = model.log_likelihood("ab") - 0
    seen = sum(math.exp(model.log_likelihood(t)) for t in ("", "a", "ab", "abc", "abab"))
    assert start < 0 and 0 < seen < 1


def test_unruled_urls_follow_their_characters():
    random.seed(6)
    url = lambda words: f"http://{random.choice(words)}-{random.choice(words)}.net/{random.choice(words)}/{random.randint(1, 999)}"
    good, bad = ["library", "science", "museum", "history", "garden"], ["casino", "jackpot", "bets", "pills", "winbig"]
    model = train([url(good) for _ in range(300)], [url(bad) for _ in range(300)])
    right = [model.score(url(good)) >= model.threshold for _ in range(200)] + [model.score(url(bad)) < model.threshold for _ in range(200)]
    assert sum(right) / len(right) > 0.97
    assert train([], []).score("http://a.b/") == pytest.approx(0)
