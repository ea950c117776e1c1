"""Exact duplicates against a dictionary of normalised texts."""

import hashlib
from collections import defaultdict

import pytest

from starboard.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates


def lower_ascii(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_match_a_dictionary(corpus, keep):
    groups = defaultdict(list)
    for r in corpus.collect():
        groups[lower_ascii(r.text)].append(r.doc_id)
    pick = min if keep == "smallest" else max
    expected = {(i, pick(ids), len(ids), i == pick(ids), hashlib.sha256(t).hexdigest())
                for t, ids in groups.items() for i in ids}
    got = mark_exact_duplicates(corpus, keep=keep, carry=["doc_id"])
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == expected
    assert got.count() == corpus.count()


def test_a_group_over_many_partitions(spark):
    """One text in most rows spreads over partitions and is still one group."""
    rows = spark.range(4000).selectExpr("id AS doc_id", "if(id % 8 = 0, concat('t', id), 'Hot') AS text")
    got = mark_exact_duplicates(rows.repartition(8))
    hot = got.where("text = 'Hot'").selectExpr("count(*)", "count_if(kept)", "min(keep_id)",
                                               "max(keep_id)", "max(group_size)").first()
    assert tuple(hot) == (3500, 1, 1, 1, 3500)
    assert drop_exact_duplicates(rows).count() == 501


def test_odd_rows(odd_corpus, empty_corpus):
    got = mark_exact_duplicates(odd_corpus)
    assert got.where("text ILIKE 'same%'").selectExpr(
        "count(*)", "count_if(kept)", "max(keep_id)", "max(group_size)").first() == (4, 1, 1, 4)
    stays = drop_exact_duplicates(odd_corpus)
    assert stays.dtypes == odd_corpus.dtypes and stays.count() == 3
    assert mark_exact_duplicates(empty_corpus).count() == 0
