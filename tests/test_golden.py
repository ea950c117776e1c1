"""Hand-built reviews covering the edges: the cutoff boundary, missing and NaN
ratings, repeated rows, ties, a future review and a leading-zero key."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starboard.functions.dates import cutoff_epoch, cutoff_epoch_value, months_back
from starboard.plans.daily import winners
from starboard.plans.full_history import first_load_rows, summary_with_ids
from starboard.schemas import REVIEW_SCHEMA

CUT = 1404259200  # cutoff of 2015-01-02
DAY = 86400


def reviews(spark, rows):
    """Rows of (_id, asin, overall, unixReviewTime); other fields null."""
    full = [(i, r, None, None, None, a, None, None, None, None, t, None, None)
            for i, a, r, t in rows]
    return spark.createDataFrame(full, REVIEW_SCHEMA)


GOLDEN = [
    ("01", "0700099867", 5.0, CUT + DAY),        # leading zero sorts first
    ("02", "0700099867", 3.0, CUT + 2 * DAY),
    ("03", "B000000001", 4.0, CUT),              # exactly at the cutoff: out of the window
    ("04", "B000000001", 4.0, CUT + DAY),
    ("05", "B000000001", float("nan"), CUT + DAY),  # NaN means missing
    ("06", "B000000002", None, CUT + DAY),       # unrated product
    ("07", "B000000003", 4.0, CUT + 400 * DAY),  # after the run date: in
    ("08", "B000000003", 4.0, CUT + 400 * DAY),  # repeated row: counted twice
    ("09", "B000000004", 4.0, CUT - DAY),        # before the window
]


def test_months_back_examples(spark):
    cases = {"2015-01-02": "2014-07-02", "2024-03-31": "2023-09-30",
             "2024-06-30": "2023-12-30", "2024-02-29": "2023-08-29",
             "2024-08-31": "2024-02-29", "2023-08-31": "2023-02-28",
             "2024-12-31": "2024-06-30"}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["c"].isoformat()
           for r in df.select("d", months_back(F.to_date("d")).alias("c")).collect()}
    assert got == cases
    for k, v in cases.items():
        assert cutoff_epoch_value(k) == (dt.date.fromisoformat(v) - dt.date(1970, 1, 1)).days * DAY


def test_cutoff_epoch_independent_of_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(cutoff_epoch("2015-01-02").alias("c"),
                                        cutoff_epoch("2024-03-31").alias("d")).first()
            assert (row["c"], row["d"]) == (1404259200, 1696032000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_winners_on_golden_rows(spark):
    got = winners(reviews(spark, GOLDEN), "2015-01-02").orderBy("position").collect()
    # Best first: B...1 (4.0, NaN ignored), B...3 (4.0), 0700099867 (4.0), unrated last.
    by_asin = {r["asin"]: r for r in got}
    assert set(by_asin) == {"0700099867", "B000000001", "B000000002", "B000000003"}
    assert by_asin["B000000001"]["user_number"] == 2  # NaN row counted, cutoff row not
    assert by_asin["B000000001"]["avg_note"] == 4.0
    assert by_asin["B000000003"]["user_number"] == 2
    assert by_asin["B000000002"]["avg_note"] is None
    assert [r["game_id"] for r in sorted(got, key=lambda r: r["asin"])] == [1, 2, 3, 4]
    # Worst first, unrated after every number, ties by game_id.
    assert [r["asin"] for r in got] == ["0700099867", "B000000001", "B000000003", "B000000002"]


def test_fewer_than_k_and_empty_window(spark):
    assert winners(reviews(spark, GOLDEN), "2015-01-02", k=2).count() == 2
    empty = winners(reviews(spark, GOLDEN), "2030-01-01")
    assert empty.count() == 0
    assert empty.columns == ["position", "game_id", "asin", "avg_note", "user_number",
                             "oldest_note", "latest_note"]


def test_first_load_rows_keep_row_count_and_ids(spark):
    df = reviews(spark, GOLDEN)
    rows = first_load_rows(df).collect()
    assert len(rows) == len(GOLDEN)
    assert all(r["oldest_note"] <= r["latest_note"] for r in rows)
    distinct = {tuple(r) for r in rows}
    per_product = summary_with_ids(df).collect()
    assert distinct == {(r["game_id"], r["avg_note"], r["user_number"], r["oldest_note"],
                         r["latest_note"]) for r in per_product}
    assert sorted(r["game_id"] for r in per_product) == list(range(1, len(per_product) + 1))
    b1 = [r for r in per_product if r["asin"] == "B000000001"][0]
    assert b1["user_number"] == 3 and b1["avg_note"] == 4.0 and not math.isnan(b1["avg_note"])


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ids_do_not_depend_on_partitioning(spark, partitions):
    rows = [(f"{i:03d}", f"B{(i * 7919) % 500:09d}", float(i % 5 + 1), 1_400_000_000 + i)
            for i in range(2000)]
    df = reviews(spark, rows).repartition(partitions)
    got = {r["asin"]: r["game_id"] for r in summary_with_ids(df).collect()}
    assert [got[k] for k in sorted(got)] == list(range(1, len(got) + 1))


def test_hot_product_expands_over_many_tasks(spark):
    from starboard.plans.full_history import expand_to_reviews
    per_product = spark.createDataFrame([(1, 1000), (2, 3)], "game_id long, user_number long")
    out = expand_to_reviews(per_product, ["game_id", "user_number"], chunk_rows=64)
    counts = {r["game_id"]: r["count"] for r in out.groupBy("game_id").count().collect()}
    assert counts == {1: 1000, 2: 3}
    tasks = out.where("game_id = 1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert tasks > 1


def test_null_asin_in_window_fails(spark):
    rows = GOLDEN + [("10", None, 5.0, CUT + DAY)]
    with pytest.raises(Exception, match="asin"):
        winners(reviews(spark, rows), "2015-01-02").collect()
    # Outside the window a null asin does not matter.
    rows = GOLDEN + [("10", None, 5.0, CUT - DAY)]
    assert winners(reviews(spark, rows), "2015-01-02").count() == 4


def test_null_asin_or_time_fails_full_load(spark):
    for bad in [("10", None, 5.0, CUT), ("11", "B000000009", 5.0, None)]:
        with pytest.raises(Exception, match="asin|unixReviewTime"):
            first_load_rows(reviews(spark, GOLDEN + [bad])).collect()


def test_many_dates_equal_one_date_at_a_time(spark):
    """The bucketed multi-date ranking equals ranking each date on its own."""
    import random

    from starboard.operators.stats import daily_partials
    from starboard.plans.daily import top_k_for_dates

    rng = random.Random(7)
    base = 1_420_070_400  # 2015-01-01
    rows = []
    for i in range(600):
        asin = rng.choice(["0000000001", "0000000002", "B000000001", "B00000000A",
                           "B00000000Z", "B000000010"] + [f"B{j:09d}" for j in range(20, 60)])
        rating = rng.choice([1.0, 2.0, 3.0, 4.0, 5.0, 5.0, None, float("nan")])
        t = base + rng.randrange(-200, 400) * DAY + rng.choice([0, 0, 0, 1, 43200])
        rows.append((f"{i:05d}", asin, rating, t))
    df = reviews(spark, rows)
    run_dates = sorted({dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(0, 500))
                        for _ in range(25)} | {dt.date(2015, 8, 29), dt.date(2015, 8, 30),
                                               dt.date(2015, 8, 31), dt.date(2016, 2, 29)})
    dates = spark.createDataFrame([(d,) for d in run_dates], "as_of date")
    got = top_k_for_dates(daily_partials(df), dates, k=5).collect()
    got_rows = sorted((r["as_of"], r["position"], r["game_id"], r["asin"], r["user_number"],
                       r["oldest_note"], r["latest_note"], r["avg_note"]) for r in got)
    want = []
    for d in run_dates:
        for r in winners(df, d.isoformat(), k=5).collect():
            want.append((d, r["position"], r["game_id"], r["asin"], r["user_number"],
                         r["oldest_note"], r["latest_note"], r["avg_note"]))
    assert [r[:7] for r in got_rows] == [r[:7] for r in sorted(want)]
    for a, b in zip(got_rows, sorted(want)):
        assert (a[7] is None and b[7] is None) or a[7] == pytest.approx(b[7])


def test_history_classifies_against_the_board_before_each_date(spark):
    """Each date's winners are compared with the product's latest earlier win,
    else its published row; null figures equal null figures."""
    from starboard.plans.daily import classify_history
    from starboard.schemas import BOARD_SCHEMA

    d1, d2, d3 = dt.date(2015, 1, 2), dt.date(2015, 1, 3), dt.date(2015, 1, 5)
    board = spark.createDataFrame(
        [("P", 4.0, 2, 10, 20, d1), ("N", None, 1, 5, 5, d1)], BOARD_SCHEMA)
    won = spark.createDataFrame(
        [(d1, "P", 4.0, 2, 10, 20),    # equal to its published row
         (d2, "P", 4.5, 3, 10, 30),    # changed since its last win
         (d3, "P", 4.5, 3, 10, 30),    # equal to its win of d2, not to the board
         (d2, "N", None, 1, 5, 5),     # null mean on both sides
         (d3, "Q", 3.0, 1, 7, 7),      # never on the board
         (d3, "N", None, 2, 5, 9)],    # published row differs in count only
        "as_of date, asin string, avg_note double, user_number long, "
        "oldest_note long, latest_note long")
    got = {(r["as_of"], r["asin"]): (r["change"], r["old_avg_note"], r["new_avg_note"])
           for r in classify_history(board, won).collect()}
    assert got == {
        (d1, "P"): ("same", 4.0, 4.0),
        (d2, "P"): ("update", 4.0, 4.5),
        (d3, "P"): ("same", 4.5, 4.5),
        (d2, "N"): ("same", None, None),
        (d3, "Q"): ("insert", None, 3.0),
        (d3, "N"): ("update", None, None),
    }
