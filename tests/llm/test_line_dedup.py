from collections import defaultdict

from sparkstats.llm.line_dedup import remove_shared_lines


def test_shared_lines_stay_once(spark):
    # Each line i stands on i sites, twice on the first of them; the short line stands on all, and so does the empty one.
    rows = []
    for i in range(1, 13):
        for site in [0, *range(i)]:
            rows.append((len(rows), f"site{site}", f"A longer line with number {i}\nok\n\nOnly document {len(rows)} has this line"))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sites, first = defaultdict(set), {}
    for key, site, text in rows:
        for line in text.split("\n"):
            sites[line].add(site)
            first.setdefault(line, key)
    for min_sites in (2, 5, 12, 13):
        got = {r.doc_id: r for r in remove_shared_lines(docs, min_sites=min_sites).collect()}
        for key, _, text in rows:
            lines = text.split("\n")
            left = [x for x in lines if not x or len(sites[x]) < min_sites or first[x] == key]
            assert (got[key].text, got[key].lines_removed) == ("\n".join(left), len(lines) - len(left))


def test_odd_rows(odd_docs, no_docs):
    rows = remove_shared_lines(odd_docs, min_sites=1).collect()
    assert sorted(map(str, rows)) == sorted(str(r)[:-1] + ", lines_removed=0)" for r in odd_docs.collect())
    both = remove_shared_lines(odd_docs.union(odd_docs.selectExpr("doc_id + 10", "text", "'other'", "value", "`KEY`")), min_sites=2).collect()
    texts = {r.doc_id: r.text for r in both}
    assert texts[1] == "The same text twice." and texts[11] == "" and texts[12] is None and texts[14] == ""
    assert remove_shared_lines(no_docs).count() == 0
