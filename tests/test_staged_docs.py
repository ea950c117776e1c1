"""Staged JSON lines: validation, quarantine, field census, merge and late arrivals,
each checked against a plain-Python statement over the same lines."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from docs_python import REVIEW_FIELDS, parse_line

from starboard.functions.dates import cutoff_epoch_value
from starboard.plans import staged


def _docs(folder):
    return pq.read_table(f"{folder}/review_docs.parquet").to_pylist()


def _plain(v):
    """Maps as dicts whichever way they were read (dict or list of pairs)."""
    if isinstance(v, list) and v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
        return dict(v)
    return v


def _same(a, b):
    a, b = _plain(a), _plain(b)
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_python(spark, request, folder, out):
    path = request.getfixturevalue(folder)
    got = {r["doc_seq"]: r for r in staged.ingest_review_docs(spark, path, out).toArrow()
           .to_pylist()}
    lines = _docs(path)
    assert len(got) == len(lines)
    for line in lines:
        reason, fields = parse_line(line["doc"])
        row = got[line["doc_seq"]]
        assert row["reason"] == reason, (line["doc"], row["reason"], reason)
        for name in REVIEW_FIELDS:
            want = None if fields is None else fields[name]
            have = row[name]
            assert _same(want, have), (line["doc"], name, want, have)


def test_report_and_quarantine(spark, sf001, out):
    lines = _docs(sf001)
    want = Counter((x["batch_name"], parse_line(x["doc"])[0] or "valid") for x in lines)
    report = staged.review_validation_report(spark, sf001).collect()
    assert {(r["batch_name"], r["reason"]): r["lines"] for r in report} == dict(want)
    bad = {r["doc_seq"]: r for r in staged.quarantine_bad_reviews(spark, sf001, out).collect()}
    want_bad = {x["doc_seq"]: x for x in lines if parse_line(x["doc"])[0] is not None}
    assert set(bad) == set(want_bad)
    for seq, row in bad.items():
        assert row["doc"] == want_bad[seq]["doc"]


def _json_kind(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def test_infer_sparse_schema(spark, sf001):
    docs, nulls, kinds = Counter(), Counter(), defaultdict(set)
    for line in _docs(sf001):
        try:
            obj = json.loads(line["doc"].strip())
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            docs[k] += 1
            if v is None:
                nulls[k] += 1
            else:
                kinds[k].add(_json_kind(v))
    got = {r["field"]: r for r in staged.infer_sparse_schema(spark, sf001).collect()}
    assert set(got) == set(docs)
    for k, row in got.items():
        assert (row["docs"], row["nulls"], list(row["types"])) == (
            docs[k], nulls[k], sorted(kinds[k]))


def _merged_python(folder):
    base = {r["_id"]: r for r in pq.read_table(f"{folder}/game_reviews.parquet").to_pylist()}
    best = {}
    for line in _docs(folder):
        reason, fields = parse_line(line["doc"])
        if reason is not None:
            continue
        stamp = (line["ingested_at"], line["doc_seq"])
        if fields["_id"] not in best or stamp > best[fields["_id"]][0]:
            best[fields["_id"]] = (stamp, fields)
    merged = dict(base)
    for key, (_, fields) in best.items():
        merged[key] = fields
    return merged, best


def test_merge_review_docs(spark, sf001, out):
    merged, _ = _merged_python(sf001)
    got = {r["_id"]: r for r in staged.merge_review_docs(spark, sf001, out).toArrow().to_pylist()}
    assert set(got) == set(merged)
    for key, want in merged.items():
        for name in REVIEW_FIELDS:
            have = got[key][name]
            assert _same(want[name], have), (key, name, want[name], have)
    # Merging the same lines again changes nothing.
    again = staged.merge_review_docs(spark, sf001, out)
    assert again.count() == len(merged)


def _run_dates(folder):
    runs = pq.read_table(f"{folder}/dag_runs.parquet").to_pylist()
    return sorted({r["logical_date"].astimezone(dt.timezone.utc).date() for r in runs
                   if r["dag_id"] == "daily_update_dag"})


def _missed(folder):
    dates = _run_dates(folder)
    out = {}
    for line in _docs(folder):
        reason, fields = parse_line(line["doc"])
        if reason is not None:
            continue
        t = fields["unixReviewTime"]
        review_date = dt.date(1970, 1, 1) + dt.timedelta(days=t // 86400)
        staged_date = line["ingested_at"].astimezone(dt.timezone.utc).date()
        hit = [d for d in dates if review_date < d < staged_date and cutoff_epoch_value(d) < t]
        if hit:
            out[line["doc_seq"]] = (len(hit), hit)
    return out


def test_late_arrivals(spark, sf001):
    want = _missed(sf001)
    got = {r["doc_seq"]: r["missed_runs"] for r in staged.late_arrivals(spark, sf001).collect()}
    assert got == {k: v[0] for k, v in want.items()}


def test_restated_dates_and_refreshed_summary(spark, sf001, out):
    want_dates = {d for _, hit in _missed(sf001).values() for d in hit}
    restated = staged.restate_late_runs(spark, sf001, f"{out}/restate")
    assert {r["as_of"] for r in restated.select("as_of").distinct().collect()} == want_dates
    merged, _ = _merged_python(sf001)
    per = defaultdict(list)
    for row in merged.values():
        if row["asin"] is not None:
            per[row["asin"]].append(row)
    got = {r["asin"]: r for r in staged.refresh_product_summary(spark, sf001, f"{out}/sum")
           .collect()}
    assert set(got) == set(per)
    for asin, rows in per.items():
        rated = [r["overall"] for r in rows if r["overall"] is not None
                 and not math.isnan(r["overall"])]
        times = [r["unixReviewTime"] for r in rows if r["unixReviewTime"] is not None]
        g = got[asin]
        assert g["user_number"] == len(rows)
        assert g["oldest_note"] == min(times) and g["latest_note"] == max(times)
        if rated:
            assert g["avg_note"] == pytest.approx(sum(rated) / len(rated))
        else:
            assert g["avg_note"] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_reviews_match_python(spark, request, folder):
    from starboard.plans import full_history
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/game_reviews.parquet").to_pylist()
    groups = defaultdict(list)
    for r in rows:
        key = tuple(("NaN" if isinstance(v, float) and math.isnan(v) else
                     tuple(sorted(v)) if isinstance(v, list) and v and isinstance(v[0], tuple)
                     else tuple(v) if isinstance(v, list) else v)
                    for k, v in r.items() if k != "_id")
        groups[key].append(r)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            ids = sorted(m["_id"] for m in members)
            want[ids[0]] = (members[0]["asin"], members[0]["reviewerID"],
                            members[0]["unixReviewTime"], len(members), ids)
    got = {r["first_id"]: (r["asin"], r["reviewerID"], r["unixReviewTime"], r["copies"],
                           list(r["ids"]))
           for r in full_history.duplicate_reviews(spark, path).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duplicate_members_match_python_and_groups(spark, request, folder):
    from pyspark.sql import functions as F

    from starboard.plans import full_history
    path = request.getfixturevalue(folder)
    rows = pq.read_table(f"{path}/game_reviews.parquet").to_pylist()
    groups = defaultdict(list)
    for r in rows:
        key = tuple(("NaN" if isinstance(v, float) and math.isnan(v) else
                     tuple(sorted(v)) if isinstance(v, list) and v and isinstance(v[0], tuple)
                     else tuple(v) if isinstance(v, list) else v)
                    for k, v in r.items() if k != "_id")
        groups[key].append(r["_id"])
    want = Counter()
    for ids in groups.values():
        if len(ids) >= 2:
            for i in ids:
                want[(min(ids), i, len(ids))] += 1
    members = full_history.duplicate_review_members(spark, path)
    got = Counter(tuple(r) for r in members.collect())
    assert got == want
    exploded = Counter(
        tuple(r) for r in full_history.duplicate_reviews(spark, path)
        .select("first_id", F.explode("ids").alias("_id"), "copies").collect())
    assert got == exploded


def test_refreshed_day_partials_match_python(spark, sf001, out):
    merged, _ = _merged_python(sf001)
    want = defaultdict(lambda: [None, 0, 0, None, None])
    for row in merged.values():
        t = row["unixReviewTime"]
        if row["asin"] is None or t is None:
            continue
        g = want[(row["asin"], dt.date(1970, 1, 1) + dt.timedelta(days=(t - 1) // 86400))]
        r = row["overall"]
        if r is not None and not math.isnan(r):
            g[0] = (g[0] or 0.0) + r
            g[1] += 1
        g[2] += 1
        g[3] = t if g[3] is None else min(g[3], t)
        g[4] = t if g[4] is None else max(g[4], t)

    def check(df):
        got = {(r["asin"], r["review_day"]): [r["rating_sum"], r["rated"], r["reviews"],
                                              r["min_time"], r["max_time"]]
               for r in df.collect()}
        assert set(got) == set(want)
        for k, (s, *rest) in want.items():
            assert got[k][1:] == rest
            assert got[k][0] == (None if s is None else pytest.approx(s))

    root = f"{out}/partials"
    check(staged.refresh_day_partials(spark, sf001, root))
    # Refreshing again with the same deliveries changes nothing.
    check(staged.refresh_day_partials(spark, sf001, root))


def test_restating_ignores_what_its_folder_holds(spark, sf001, out):
    from compare import _norm, sorted_rows

    def rows(df):
        return sorted_rows([tuple(_norm(v) for v in r) for r in df.collect()])

    plain = staged.restate_late_runs(spark, sf001, f"{out}/plain")
    root = f"{out}/maintained"
    staged.refresh_day_partials(spark, sf001, root)
    maintained = staged.restate_late_runs(spark, sf001, root)
    assert plain.count() > 0
    assert rows(maintained) == rows(plain)


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_delivered_line_is_accounted_for(spark, folder, out):
    base = {r["_id"]: r for r in pq.read_table(f"{folder}/game_reviews.parquet").to_pylist()}
    _, best = _merged_python(folder)
    want = defaultdict(Counter)
    for line in _docs(folder):
        reason, fields = parse_line(line["doc"])
        count = want[line["batch_name"]]
        count["offered"] += 1
        if reason is not None:
            count["rejected"] += 1
        elif best[fields["_id"]][0] != (line["ingested_at"], line["doc_seq"]):
            count["superseded"] += 1
        elif fields["_id"] not in base:
            count["inserted"] += 1
        else:
            held = base[fields["_id"]]
            same = all(_same(held[n], fields[n]) for n in REVIEW_FIELDS)
            count["unchanged" if same else "updated"] += 1
    rows = staged.reconcile_deliveries(spark, folder, out).collect()
    names = ["offered", "rejected", "superseded", "inserted", "updated", "unchanged"]
    assert {r.batch_name: [r[n] for n in names] for r in rows} == {
        batch: [count[n] for n in names] for batch, count in want.items()}


def test_game_ids_before_and_after_the_merge(spark, folder, out):
    def ids(rows):
        return {a: i for i, a in enumerate(sorted({r["asin"] for r in rows} - {None}), 1)}

    old = ids(pq.read_table(f"{folder}/game_reviews.parquet", columns=["asin"]).to_pylist())
    new = ids(_merged_python(folder)[0].values())
    got = {r.asin: (r.old_game_id, r.new_game_id)
           for r in staged.remap_game_ids(spark, folder, out).collect()}
    assert got == {a: (old.get(a), new.get(a)) for a in old.keys() | new.keys()}
