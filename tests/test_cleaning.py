"""Cell cleaning: integer-looking text, price parsing, failed batches and quarantine."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skuforge.functions.columns import clean_text_col, parse_price_col, price_malformed_col
from skuforge.operators import cleaning

TEXT_CASES = [("007", "7"), (" +5 ", "5"), ("-0", "0"), ("-05", "-5"), ("12.0", "12.0"), ("A01", "A01"),
              ("EA ", "EA "), ("1_000", "1_000"), ("", ""), (None, None), ("00000000000000000000123", "123"),
              ("98765432109876543210", "98765432109876543210")]
PRICE_CASES = [("12.5", Decimal("12.5"), False), (" 7 ", Decimal(7), False), ("", Decimal(0), False),
               (None, None, False), ("$1,200.00", None, True), ("12,50", None, True), ("N/A", None, True),
               ("inf", None, True), ("1e3", None, True), (" ", None, True), ("1.00005", Decimal("1.0001"), False),
               ("-1.00005", Decimal("-1.0001"), False), (".25", Decimal("0.25"), False), ("+4", Decimal(4), False)]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(a,) for a, _ in TEXT_CASES], "c string")
    got = [r[0] for r in df.select(clean_text_col("c")).collect()]
    assert got == [b for _, b in TEXT_CASES]


def test_price_cases(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in PRICE_CASES], "c string")
    rows = df.select(parse_price_col("c"), price_malformed_col("c")).collect()
    for (cell, value, bad), row in zip(PRICE_CASES, rows):
        assert row[0] == value, cell
        assert row[1] == bad, cell


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789.aA_\t", max_size=8)), min_size=1, max_size=40))
def test_clean_text_idempotent_and_matches_string_form(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    once = df.select(clean_text_col("c").alias("c"))
    twice = once.select(clean_text_col("c").alias("c"))
    by_column = df.select(clean_text_col(F.col("c")).alias("c"))
    a, b, c = ([r[0] for r in x.collect()] for x in (once, twice, by_column))
    assert a == b == c


def _feed(spark, rows):
    schema = "source_file string, received_at timestamp, row_no long, product_code string, name string, cost_1 string"
    return cleaning.with_missing_fields(spark.createDataFrame(rows, schema))


def test_first_bad_batch_drops_it_and_later_ones(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [("a.csv", t, i, f"C{i}", "n", "$1,200" if i == 1500 else "1") for i in range(2500)]
    rows += [("b.csv", t, i, f"D{i}", "n", "2") for i in range(10)]
    kept, report = cleaning.isolate_failures(cleaning.prepare_feed(_feed(spark, rows)))
    rep = report.collect()
    assert [(r.source_file, r.batch_no, r.first_sheet_row, r.last_sheet_row, r.kept_rows) for r in rep] == \
        [("a.csv", 1, 1002, 2002, 1000)]
    counts = {r.source_file: r["count"] for r in kept.groupBy("source_file").count().collect()}
    assert counts == {"a.csv": 1000, "b.csv": 10}


def test_blank_codes_are_quarantined(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [("a.csv", t, 0, "  ", "x", "1"), ("a.csv", t, 1, None, "y", "1"), ("a.csv", t, 2, "007", "z", "1")]
    prepared = cleaning.prepare_feed(_feed(spark, rows))
    coded, blank = cleaning.split_blank_codes(prepared)
    assert [r.product_code for r in coded.collect()] == ["7"]
    assert sorted(r.row_no for r in blank.collect()) == [0, 1]
