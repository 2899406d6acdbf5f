import random
from collections import Counter

from sparkstats.llm import line_rules


def test_repeated_words_equal_a_count_of_windows():
    random.seed(4)
    for _ in range(1000):
        words = random.choices("abc", k=random.randint(0, 14))
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        assert line_rules.repeated_words(words) == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})


def test_lines_fail_by_their_own_rule():
    plain = "This line of a text has a few words, and then it ends."
    rule = lambda line: line_rules.failed_rule(line, line.split())
    assert rule(plain) is None and rule("Short heading") is None
    assert rule("one two three four five six seven eight nine ten eleven") == "punctuation"
    assert rule("BUY!! NOW!! CHEAP!!") == "punctuation"
    assert rule("Home | News | Sports | About us.") == "navigation"
    assert rule("Read our privacy policy.") == "boilerplate"
    assert rule("so so so so so.") == "echoes"
    cleaned = line_rules.clean(f"{plain}\nHome | News | Sports\n\n{plain}\n{plain[:-1]} here.")
    assert cleaned.text == f"{plain}\n\n{plain[:-1]} here." and cleaned.words == 13 * 3 + 1 + 5 and cleaned.words_kept == 13 * 2 + 1


def test_sentences_of_other_scripts_and_about_policies_stay():
    rule = lambda line: line_rules.failed_rule(line, line.split())
    assert rule("यह एक लंबा वाक्य है जिसमें बहुत सारे शब्द हैं और वह यहाँ समाप्त होता है।") is None
    assert rule("The court found that the company had changed its privacy policy without telling anyone who used the service.") is None
    assert rule("By using this site you agree to our terms of service and privacy policy.") == "boilerplate"
    for footer in ("© 2026 Musterverlag. Alle Rechte vorbehalten.", "Tous droits réservés.", "Aviso legal y política de privacidad."):
        assert rule(footer) == "boilerplate"
    assert rule("El juez leyó el aviso legal que la empresa había publicado en marzo para todos sus clientes.") is None


def test_documents_stay_or_go_by_what_their_lines_lose(spark):
    text = [" ".join(f"{word}{i}" for i in range(12)) + "." for word in ("river", "bird", "tree", "stone", "cloud")]
    menu = [f"Home | News {i} | Sports | About us | Contact | Help | Jobs | Shop" for i in range(4)]
    rows = line_rules.clean_documents(spark.createDataFrame([(1, "\n".join(text)), (2, "\n".join([*text, menu[0]])), (3, "\n".join(text + menu))], "doc_id int, text string")).collect()
    assert {r.doc_id: (r.base_failed, r.kept, r.cleaned) for r in rows} == {1: (False, True, "\n".join(text)), 2: (False, True, "\n".join(text)), 3: (False, False, "\n".join(text))}


def test_odd_rows(odd_docs, no_docs):
    rows = line_rules.clean_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count() and not any(r.kept for r in rows)
    assert {(r.n_words, r.word_chars) for r in rows if r.doc_id in (2, 3, 5)} == {(0, 0)}
    assert next(r.n_repeat_words for r in rows if r.doc_id == 4) == 30_000
    assert line_rules.clean_documents(line_rules.clean_documents(no_docs)).count() == 0
