import pytest
from pyspark.sql import functions as F

from sparkstats.operators import clicks, encoding, metrics
from sparkstats.sources import feeds

COLS = ["id", "click", "site"]


def _lines(spark, texts, name="f1.csv"):
    return spark.createDataFrame([(name, i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_feed_parsing_cases(spark):
    # made-up feed lines for the test, including deliberately malformed ones
    texts = [
        "\ufeffid,click,site",
        "1,0,abc",
        "",
        '2,1,"a,b ""q"""',
        "3,1,",
        "4,1",
        "5,1,x,extra",
        '6,"broken,x',
        "id,click,site",
        " 7 , 1 ,Mixed",
        "#### junk ####",
    ]
    accepted, quarantine = feeds.parse_feed_lines(_lines(spark, texts), COLS)
    acc = {r.line_no: (r.id, r.click, r.site) for r in accepted.collect()}
    assert acc == {1: ("1", "0", "abc"), 3: ("2", "1", 'a,b "q"'), 4: ("3", "1", None), 9: (" 7 ", " 1 ", "Mixed")}
    assert sorted(r.line_no for r in quarantine.collect()) == [5, 6, 7, 10]


def test_feed_headers_dropped_in_every_file(spark):
    a = _lines(spark, ["id,click,site", "1,0,x"], "a.csv")
    b = _lines(spark, ["\ufeffid,click,site", "2,1,y"], "b.csv")
    accepted, quarantine = feeds.parse_feed_lines(a.unionByName(b), COLS)
    assert sorted(r.id for r in accepted.collect()) == ["1", "2"] and quarantine.count() == 0


def test_line_counts(spark):
    lines = spark.createDataFrame([("banana",), ("A",), ("cab",), ("aa",), ("",)], "line string")
    r = feeds.count_lines_with(lines, {"with_a": "a", "with_b": "b"}).first()
    assert (r.with_a, r.with_b) == (3, 2)


def test_metrics_fixture(spark):
    scored = spark.createDataFrame([(0.8, 1.0), (0.4, 0.0)], "prediction double, label double")
    assert metrics.log_loss(scored).first().log_loss == pytest.approx(0.366985, abs=1e-6)
    assert metrics.mean_absolute_error(scored).first().mae == pytest.approx(0.3)
    worst = spark.createDataFrame([(0.0, 1.0)], "prediction double, label double")
    assert metrics.log_loss(worst).first().log_loss == pytest.approx(34.538776, abs=1e-6)
    weighted = spark.createDataFrame([(0.8, 1.0, 3), (0.4, 0.0, 1)], "prediction double, label double, w long")
    raw = spark.createDataFrame([(0.8, 1.0)] * 3 + [(0.4, 0.0)], "prediction double, label double")
    assert metrics.log_loss(weighted, weight="w").first().log_loss == pytest.approx(metrics.log_loss(raw).first().log_loss)
    assert metrics.error_rate(raw).first().error_rate == 0.0
    conf = {(r.prediction, r.label): r.rows for r in metrics.confusion_counts(raw).collect()}
    assert conf == {(1.0, 1.0): 3, (0.0, 0.0): 1}


def test_site_rate_scores_equal_row_level_scores(spark):
    rows = [("s1", "1"), ("s1", "0"), ("s1", "0"), ("s2", "1"), (None, "0"), (None, "1"), ("s3", "0")]
    df = clicks.valid_clicks(spark.createDataFrame(rows, "site_id string, click string"))
    grouped = metrics.log_loss(clicks.group_rate_scores(df), weight="rows").first().log_loss
    share = df.groupBy("site_id").agg(F.avg("label").alias("prediction"))
    per_row = df.join(share, on=df["site_id"].eqNullSafe(share["site_id"])).select("prediction", "label")
    assert grouped == pytest.approx(metrics.log_loss(per_row).first().log_loss)


def test_dictionary_orders_by_utf16_units(spark):
    # U+FFFF sorts after the emoji by UTF-16 code units but before it by code point
    rows = [("10",), ("2",), ("B",), ("a",), (None,), ("\uffff",), ("\U0001f600",)]
    df = spark.createDataFrame(rows, "v string")
    codes = {r.value: r.code for r in encoding.category_dictionary(df, ["v"]).collect()}
    order = sorted(codes, key=codes.get)
    assert order == ["", "10", "2", "B", "a", "\U0001f600", "\uffff"]
    card = encoding.category_cardinality(df, ["v"]).first()
    assert card.distinct_values == 7


def test_ordinal_encode_and_assemble(spark):
    rows = [("r1", "1", "x", "p"), ("r2", "0", "y", None), ("r1", "1", "x", "p")]
    df = spark.createDataFrame(rows, "id string, click string, f string, g string")
    enc = encoding.ordinal_encode(df, ["click", "f", "g"])
    got = sorted((r.id, tuple(r.codes)) for r in enc.collect())
    assert got == [("r1", (1, 0, 1)), ("r1", (1, 0, 1)), ("r2", (0, 1, 0))]
    dense = sorted((r.id, r.label, tuple(r.features)) for r in encoding.assemble_features(enc).collect())
    assert dense[2] == ("r2", 0.0, (1.0, 0.0))


def test_unpivot_and_value_counts(spark):
    df = spark.createDataFrame([("1", "0", None), ("2", " 1", "z")], "id string, click string, f string")
    cells = encoding.unpivot_cells(df, ["id", "click", "f"])
    assert cells.count() == 6 and cells.filter("value is null").count() == 1
    vc = {r.value: r.rows for r in encoding.value_counts(df, "click").collect()}
    assert vc == {"0": 1, " 1": 1}


def test_label_audit(spark):
    rows = [("a", "1", "x"), ("a", "1", "x"), ("a", "0", "x"), ("b", None, "y"), ("c", "1.0", "z")]
    df = spark.createDataFrame(rows, "id string, click string, f string")
    got = {r.check: r.rows for r in clicks.label_audit(df).collect()}
    assert got == {"rows": 5, "valid_label": 3, "null_label": 1, "other_label": 1, "exact_repeats": 1, "conflicting_ids": 1}


def test_click_csv_round_trip(spark, scratch):
    rows = [("1", "0", "a,b"), ("2", "1", None), ("3", "1", 'say "hi"')]
    df = spark.createDataFrame(rows, "id string, click string, site string")
    df.coalesce(2).write.option("header", True).csv(f"{scratch}/csv")
    back = feeds.read_click_csv(spark, f"{scratch}/csv", COLS)
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_delivered_files_become_numbered_lines(spark, scratch):
    import os

    from sparkstats.sources.text import file_lines

    os.makedirs(f"{scratch}/landing")
    # made-up feed files for the test: a header with a byte-order mark, CRLF endings, a junk line
    with open(f"{scratch}/landing/a.csv", "w", newline="") as f:
        f.write("\ufeffid,click,site\r\n1,0,x\r\n#junk\r\n")
    with open(f"{scratch}/landing/b.csv", "w", newline="") as f:
        f.write("id,click,site\n2,1,\"q,r\"\n")
    lines = file_lines(spark, f"{scratch}/landing")
    got = {(r.file_name.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    assert got[("a.csv", 1)] == "1,0,x" and got[("b.csv", 1)] == '2,1,"q,r"'
    accepted, quarantine = feeds.parse_feed_lines(lines, COLS)
    assert sorted((r.id, r.site) for r in accepted.collect()) == [("1", "x"), ("2", "q,r")]
    assert [r.line for r in quarantine.collect()] == ["#junk"]


def test_delivered_files_stream_into_the_same_records(spark, scratch):
    import os

    from sparkstats.sources.text import file_lines_stream

    os.makedirs(f"{scratch}/landing")
    # made-up feed files for the test, arriving one after the other
    with open(f"{scratch}/landing/a.csv", "w") as f:
        f.write("id,click,site\n1,0,x\n")

    def run():
        accepted, _ = feeds.parse_feed_lines(file_lines_stream(spark, f"{scratch}/landing"), COLS)
        q = (accepted.dropDuplicates(["file_name", "line_no"]).writeStream.format("parquet")
             .option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/ck")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    with open(f"{scratch}/landing/b.csv", "w") as f:
        f.write("id,click,site\n2,1,y\n3,1,z\n")
    run()
    got = sorted(r.id for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == ["1", "2", "3"]


def test_sketches_against_exact_counts(spark):
    from sparkstats.operators import sketches

    # one hot site with a third of the rows, many rare ones, and nulls
    rows = [("hot", f"d{i % 5000}") for i in range(6000)] + [(f"s{i}", None) for i in range(12000)] + [(None, "x")] * 100
    df = spark.createDataFrame(rows, "site string, device string")
    card = {r.column: r.approx_distinct for r in sketches.approx_cardinality(df, ["site", "device"]).collect()}
    assert abs(card["site"] - 12001) <= 0.05 * 12001
    assert abs(card["device"] - 5001) <= 0.05 * 5001
    hh = {r.site: r.approx_rows for r in sketches.heavy_hitters(df, "site", share=0.01).collect()}
    assert hh == {"hot": 6000}
