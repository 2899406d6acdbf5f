import random

from sparkstats.llm.decontaminate import contaminated_pairs, remove_contaminated

QUESTION = "Yesterday the farmer Anna had 12 apples and gave 5 apples to Ben, so 12 minus 5 were left over."
DOCS = [
    (1, f"Before it. {QUESTION} After it."),
    (2, QUESTION.replace("12", "30").replace("5", "7").replace("Anna", "Carl").replace("Ben", "Dora")),
    (3, "Yesterday the farmer Carl had 30 apples and gave 7 apples to Dora, so 31 minus 8 were left over."),
    (4, "Yesterday the farmer slept."),
    (5, QUESTION.lower().replace(",", "")),
    (6, "He walked 3 km and then 4 more km before noon on that day."),
    (6, "He walked 3 km and then 4 more km before noon on that day."),
]


def test_copies_and_changed_slots_are_found(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame([(7, QUESTION), (8, "He walked 5 miles and then 2 more miles before noon"), (9, None), (10, "too short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_pairs(docs, items).collect()}
    assert found == {(1, 7), (2, 7), (5, 7), (6, 8)}
    assert sorted(r.doc_id for r in remove_contaminated(docs, items).collect()) == [3, 4]


def test_windows_that_begin_late_and_short_items(spark):
    docs = spark.createDataFrame([(1, "x y z alpha beta gamma delta epsilon"), (2, "alpha beta gamma delta")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Alpha beta gamma delta epsilon")], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.matched_words) for r in contaminated_pairs(docs, items).collect()] == [(1, 1, 5)]


def _pairs(spark, docs, items):
    found = contaminated_pairs(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {(r.doc_id, r.item_id) for r in found.collect()}


def test_copies_dense_in_numbers_or_names_are_found(spark):
    # Made-up items and names.
    items = ["Compute 12 + 15 + 18 - 7 * 3 + 44 / 11 - 9 now.", "the list: Anna Berg, Carl Dahl, Eva Falk, Gus Holm, Ida Juhl"]
    docs = [f"A page with it. {items[0]} More.", f"Here is {items[1]}, and others.", "Compute 13 + 16 + 19 - 8 * 4 + 45 / 12 - 8 now."]
    assert _pairs(spark, docs, items) == {(0, 0), (1, 1)}


def test_different_numbers_may_become_equal(spark):
    item = "On the bus are 4 adults and 6 children until 9 people get off at noon."
    docs = [item.replace("4", "5").replace("6", "7").replace("9", n) for n in "78"]
    assert _pairs(spark, docs, [item]) == {(0, 0), (1, 0)}


def test_names_that_begin_sentences_may_change(spark):
    # Made-up items; the second has a single window.
    items = ["Tom sold three red apples at noon. Sam bought four green pears at night.", "Paris is the capital of which country"]
    docs = [items[0].replace("Tom", "Max").replace("Sam", "Leo"), f"He asked {items[1]} and left.", "they asked what rome is the capital of", items[1].lower()]
    assert _pairs(spark, docs, items) == {(0, 0), (1, 1), (3, 1)}


def test_short_items_and_repeated_patterns_are_found(spark):
    items = ["What is 12 + 30?", "Tom has 3 cats, Sam has 5 cats, Ann has 7 cats.", "Paris"]
    docs = ["So: What is 12 + 30?", "What is 13 + 30?", "Now Max has 2 cats, Leo has 9 cats, Eva has 4 cats.", "Paris is large."]
    assert _pairs(spark, docs, items) == {(0, 0), (2, 1)}


def test_items_that_begin_alike_are_told_apart(spark):
    start = "Which of the following best describes the role of"
    items = [f"{start} {rest}?" for rest in ("enzymes in digestion", "the heart in mammals", "light in plant growth")]
    docs = [f"{start} water in soil?", f"Asked: {items[1]}", f"{start} enzymes"]
    assert _pairs(spark, docs, items) == {(1, 1)}


def test_long_parts_and_changed_copies_equal_brute_force(spark):
    # Made-up words; each document has a part of an item, with some numbers changed, between other words.
    random.seed(6)
    words = lambda n: [random.choice("abcdefgh") * random.randint(1, 3) + random.choice("xyz") for _ in range(n)]
    items = [words(random.randint(10, 40)) for _ in range(12)]
    for item in items:
        item[len(item) // 2] = "17"
    docs, expected = [], set()
    for number in range(120):
        i = random.randrange(len(items))
        length = random.randint(5, len(items[i]))
        first = random.randint(0, len(items[i]) - length)
        part = [random.choice(["17", "23"]) if w == "17" else w for w in items[i][first : first + length]]
        docs.append(" ".join([*words(random.randint(0, 9)), "so", *part, "thus", *words(5)]))
        if length == len(items[i]) or length >= 8 and (length >= 0.7 * len(items[i]) or length >= 13):
            expected.add((number, i))
    assert _pairs(spark, docs, [" ".join(i) for i in items]) == expected


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "word word word word word word word word"), (None, "No key here at all, none.")], "item_id long, text string")
    assert [r.doc_id for r in contaminated_pairs(odd_docs, items).collect()] == [4]
    assert remove_contaminated(odd_docs, items).count() == odd_docs.count() - 1
    assert contaminated_pairs(no_docs, items).count() == contaminated_pairs(odd_docs, items.limit(0)).count() == 0
