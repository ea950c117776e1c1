"""Jobs that must refuse bad input, and leave earlier tables intact when they do."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from starboard.operators.projection import SchemaViolation, conform, project_keep
from starboard.operators.upsert import upsert
from starboard.plans import full_history
from starboard.sources import files, tables
from starboard.schemas import WAREHOUSE_SCHEMA
from starboard.sources.tables import EmptyReplacement

ERRORS = (PySparkException, Exception)


def test_full_load_fails_on_null_asin_and_keeps_table(spark, sf0001, odd, out):
    before = full_history.first_load(spark, sf0001, out_root=out).count()
    with pytest.raises(ERRORS):
        full_history.first_load(spark, odd, out_root=out).count()
    assert tables.read_table(spark, out, "video_games").count() == before


def test_conform_names_the_column(spark):
    df = spark.createDataFrame([(None, 1.0, 1, 5, 6)], WAREHOUSE_SCHEMA)
    with pytest.raises(ERRORS, match="game_id"):
        conform(df).collect()


def test_empty_replacement_refused(spark, out):
    df = spark.createDataFrame([(1, 1.0, 1, 5, 6)], WAREHOUSE_SCHEMA)
    tables.load_truncate(df, out, "t")
    with pytest.raises(EmptyReplacement):
        tables.load_truncate(df.limit(0), out, "t")
    assert tables.read_table(spark, out, "t").count() == 1
    assert tables.load_truncate(df.limit(0), out, "t", allow_empty=True).count() == 0


def test_upsert_rejects_repeated_or_null_keys(spark, out):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    tables.write_table(target, out, "board")
    for bad in ([("a", 5), ("a", 6)], [(None, 5)]):
        batch = spark.createDataFrame(bad, "k string, v int")
        with pytest.raises(ERRORS):
            tables.write_table(upsert(tables.read_table(spark, out, "board"), batch, "k"),
                               out, "board")
    assert sorted(tables.read_table(spark, out, "board").collect()) == sorted(target.collect())


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    batch = spark.createDataFrame([("a", 9, None), ("c", 3, "z")], "k string, v int, w string")
    once = upsert(target, batch, "k")
    twice = upsert(once, batch, "k")
    want = [("a", 9, None), ("b", 2, "y"), ("c", 3, "z")]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(want, key=repr)


def test_keep_unknown_column_is_an_error(spark):
    df = spark.range(1)
    with pytest.raises(SchemaViolation):
        project_keep(df, ["id", "nope"])


def test_csv_binds_by_header_name(spark, tmp_path):
    path = str(tmp_path / "swapped.csv")
    df = spark.createDataFrame([(1, 2.5, 3, 10, 20)], WAREHOUSE_SCHEMA)
    files.write_csv(df.select("game_id", "avg_note", "user_number", "latest_note",
                              "oldest_note"), path)
    back = files.read_csv_typed(spark, path, WAREHOUSE_SCHEMA).first()
    assert (back["oldest_note"], back["latest_note"]) == (10, 20)


def test_csv_bad_cell_or_missing_header_fails(spark, tmp_path):
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text("game_id,avg_note,user_number,oldest_note,latest_note\n"
                                  "x,1.0,1,2,3\n")
    with pytest.raises(ERRORS):
        files.read_csv_typed(spark, str(bad), WAREHOUSE_SCHEMA).collect()
    short = tmp_path / "short"
    short.mkdir()
    (short / "part.csv").write_text("game_id,avg_note\n1,1.0\n")
    with pytest.raises(files.HeaderMismatch):
        files.read_csv_typed(spark, str(short), WAREHOUSE_SCHEMA)


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up names with the characters a CSV writer must protect.
    names = ["plain", "", None, "  padded  ", 'quote " inside', "comma, here",
             "line\nbreak", "cr\r\nlf", "tab\there", "Ünïcødé ✓", "trailing \\"]
    df = spark.createDataFrame([(n, float(i)) for i, n in enumerate(names)] +
                               [("nan", float("nan"))], "name string, x double")
    back = files.export_csv(df, str(tmp_path / "rt.csv"), ["name", "x"])
    got = sorted(((r["name"], repr(r["x"])) for r in back.collect()), key=repr)
    want = sorted(((r["name"], repr(r["x"])) for r in df.collect()), key=repr)
    assert got == want


def test_load_with_count_reports_rows(spark, sf0001, out):
    report = full_history.load_with_count(spark, sf0001, out).first()
    n = spark.read.parquet(f"{sf0001}/game_reviews.parquet").count()
    assert (report["rows_offered"], report["rows_loaded"], report["ok"]) == (n, n, True)


def test_create_empty_table_then_load(spark, out):
    empty = tables.create_empty_table(spark, out, "video_games", WAREHOUSE_SCHEMA)
    assert empty.count() == 0 and empty.schema == WAREHOUSE_SCHEMA
    df = spark.createDataFrame([(1, 1.0, 1, 5, 6)], WAREHOUSE_SCHEMA)
    tables.load_truncate(df, out, "video_games")
    # Creating again keeps the loaded rows.
    assert tables.create_empty_table(spark, out, "video_games", WAREHOUSE_SCHEMA).count() == 1


def test_a_named_table_survives_a_failed_load(spark, tmp_path):
    """The reviews are made up: a good load, one without a product key, and another good one."""
    def load(name, rows):
        fields = "_id string, asin string, overall double, unixReviewTime long"
        spark.createDataFrame(rows, fields).write.json(f"{tmp_path}/{name}")
        return full_history.load_source_to_table(spark, f"{tmp_path}/{name}", f"{tmp_path}/out", "json",
                                                 table_name="loads_test.reviews")

    def counts():
        return [r[0] for r in spark.sql("SELECT user_number FROM loads_test.reviews").collect()]

    load("first", [("1", "A", 5.0, 86400)])
    with pytest.raises(Exception, match="is null"):
        load("second", [("1", "A", 5.0, 86400), ("2", None, 5.0, 86400)])
    assert counts() == [1]
    load("third", [("1", "A", 5.0, 86400), ("2", "A", 4.0, 86400)])
    assert counts() == [2, 2]
    spark.sql("DROP TABLE loads_test.reviews")
    spark.sql("DROP DATABASE loads_test")
