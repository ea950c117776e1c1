"""Archives written and read back."""

import gzip
from collections import defaultdict

from starboard.llm.warc import decode_message, parse_records, read_archives, sha1_digest, write_archives

PAGES = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (4, "x\r\ny", ""),
         (5, "http://a/5", "WARC/1.1\r\n\r\n0\r\n\r\n"), (6, "u", "é€😀" * 20_000), (7, "v", "é€😀" * 20_000),
         (8, "w", "a" * 16_000), (None, "n", "<p>é</p>"), (2, "http://a/2", "<p>é</p>")]


def test_every_page_comes_back(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("size", pages_size())
    rows = read_archives(spark, write_archives(pages)).collect()
    assert len(rows) == len(PAGES) and all(r.complete for r in rows)
    by_id = {r.record_id: r for r in rows}
    assert len(by_id) == len(PAGES)
    groups = defaultdict(list)
    for page, _, html in PAGES:
        groups[(html or "").encode()].append(page)
    responses = {bytes(r.payload): r for r in rows if r.record_type == "response"}
    assert set(responses) == set(groups)
    for payload, ids in groups.items():
        first = responses[payload]
        assert first.page_id == min(i for i in ids if i is not None)
        assert first.payload_digest == sha1_digest(payload)
        revisits = [r.page_id for r in rows if r.refers_to == first.record_id]
        assert sorted(map(str, [*revisits, first.page_id])) == sorted(map(str, ids))


def test_revisits_state_the_digest_of_their_page(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(write_archives(pages))
    heads = [head for f in files.collect() for head, _ in parse_records(gzip.decompress(bytes(f.content)))]
    digests = {h["warc-record-id"]: h["warc-payload-digest"] for h in heads if h["warc-type"] == "response"}
    revisits = [h for h in heads if h["warc-type"] == "revisit"]
    assert len(revisits) == 5
    assert all(h["warc-payload-digest"] == digests[h["warc-refers-to"]] for h in revisits)


def pages_size():
    from pyspark.sql import functions as F
    return F.lit("an extra column")


def test_short_payloads_are_written_whole(spark):
    pages = spark.createDataFrame([(i, "u", t) for i, t in enumerate(["ab", "ab", "abcd", "abcd"])],
                                  "page_id long, url string, html string")
    rows = read_archives(spark, write_archives(pages, least_revisit=3)).collect()
    assert sorted(r.record_type for r in rows) == ["response"] * 3 + ["revisit"]
    assert read_archives(spark, write_archives(pages.where("false"))).count() == 0


def test_a_lost_segment_is_noticed(spark, tmp_path):
    """An archive damaged on purpose: its last continuation is gone."""
    pages = spark.createDataFrame([(1, "u", "ab" * 30_000)], "page_id long, url string, html string")
    folder = write_archives(pages)
    content = b"".join(gzip.decompress(bytes(r.content)) for r in spark.read.format("binaryFile")
                       .option("pathGlobFilter", "*.gz").load(folder).collect())
    assert len(list(parse_records(content))) == 4
    (tmp_path / "cut.gz").write_bytes(gzip.compress(content[:content.rindex(b"WARC/1.1")]))
    row = read_archives(spark, f"file://{tmp_path}").first()
    assert (row.complete, row.payload) == (False, None)


def test_chunks_of_a_message():
    assert decode_message(b"HTTP/1.1 200 OK\r\n\r\n3;x=y\r\nabc\r\n2\r\n\r\n\r\n0\r\n\r\n") == b"abc\r\n"
    assert decode_message(b"HTTP/1.1 200 OK\r\n\r\n3\r\nab") is None
