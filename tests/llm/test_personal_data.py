"""Personal data against the plain patterns. All data here are made up for the tests."""

import re

import pyarrow as pa
import pytest

from starboard.llm import personal_data
from starboard.llm.personal_data import KINDS, candidates, find_personal_data, luhn, pattern_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
TEXTS = ["mail a.b+c@mail.example.com, or x@y. @a.b@c.d é@é.com e@-.-", "a@b.c@d.e@f.g", "1.2.3.4.5.6.7.8 256.1.1.1 010.0.0.255",
         "card 4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (528) 555-3435 +12 +49 30 1234567.", "+1" + " " * 40 + "2345678",
         "1.1.1.1 4111111111111111", "+1+2 3+44 (0)20 7946 0018", "tel 00 1 2 3", "", "12 4111111111111111 ok",
         "5.5.5.5555555555555555555555555555"]


def plain_spans(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == 2 and not (16 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == 3 and not 8 <= len(digits) <= 15:
                continue
            spans.append((kind, *m.span()))
    return spans


@pytest.mark.parametrize("text", TEXTS)
def test_patterns_match_the_plain_ones(text):
    assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + " @", "+1" + "(" * 200_000, "1.1" * 70_000, "a@" * 100_000):
        pattern_spans(text)
        list(candidates(text))


def test_a_text_of_spaced_digits_is_handed_on_in_bounded_batches(monkeypatch):
    """Nearly every digit begins several candidates."""
    monkeypatch.setattr(personal_data, "BATCH_ROWS", 500)
    text = " ".join(str(i * 7 % 10) for i in range(20_000)) + " jo@example.com"
    batch = pa.record_batch({"row": [7], "id": [1], "text": [text]})
    batches = list(personal_data._search(iter([batch])))
    assert max(b.num_rows for b in batches) <= 500 and len(batches) > 3
    rows = [r for b in batches for r in b.to_pylist()]
    assert {(r["row"], r["id"]) for r in rows} == {(7, 1)}
    assert [tuple(s.values()) for s in rows[0]["spans"]] == plain_spans(text)
    assert sum(r["candidate"]["n"] for r in rows[1:]) == len(set(candidates(text)))


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    taken = []
    examples = personal_data._examples
    monkeypatch.setattr(personal_data, "_examples", lambda df: taken.append(examples(df)) or taken[0])
    texts = [" ".join(str((i + j) * 7919 % 9973) for j in range(40)) + f" +1 555 010 {1000 + i}" for i in range(300)]
    find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    proposed = sum(len(set(candidates(t))) for t in texts)
    assert taken[0].agg({"n": "sum"}).first()[0] == proposed > 20_000


def test_phone_of_many_groups_is_added_whole(spark):
    phone = "+33 1 23 45 67 89"
    assert (KINDS.index("phone"), 0, len(phone)) in candidates(f"{phone} 10.0.0.1")
    rows = [(i, f"call +33 {i % 9 + 1} {i % 90 + 10} 45 {i % 70 + 20} 89 or write") for i in range(300)]
    rows += [(i, f"order {i * 7919} of {i * 37} at 3.14") for i in range(300, 600)]
    rows += [(600, f"{phone} 10.0.0.1")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 600").first()
    assert [tuple(s) for s in found.spans] == [(KINDS.index("ip"), 18, 26)]
    assert [tuple(s) for s in found.added] == [(KINDS.index("phone"), 0, len(phone))]


def test_hidden_card_is_added_and_clean_text_left_alone(spark):
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "6011000990139424"]
    rows = [(i, f"number {cards[i % 4]} paid by jo.{i}@mail{i % 9}.example.com") for i in range(300)]
    rows += [(i, f"order {i * 7919} of {1000000000000000 + i * 37} at 3.14") for i in range(300, 600)]
    rows += [(600, "code 12 4111111111111111 ok"), (601, "plain words only"), (None, None), (5, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS row", "2 AS spans")
    found = find_personal_data(docs).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    assert all([tuple(s) for s in by_id[i].spans] == plain_spans(t or "") for i, t in rows)
    assert [tuple(s) for s in by_id[600].added] == [(KINDS.index("card"), 8, 24)]
    assert not by_id[601].added and not by_id[None].added
    assert all(not by_id[i].added for i in range(300, 600) if not luhn(str(1000000000000000 + i * 37)))


def test_empty_table_and_no_candidates(spark, empty_corpus):
    assert find_personal_data(empty_corpus).count() == 0
    plain = spark.createDataFrame([(1, "nothing here")], "doc_id long, text string")
    assert find_personal_data(plain).first().added == []
