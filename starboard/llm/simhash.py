"""Near duplicates by SimHash, found by meeting in the middle.

Two fingerprints that differ in at most ``radius`` bits have a value between them that
is within half the radius of both. So every distinct fingerprint emits all variants
within half the radius, and fingerprints that share a variant are checked and linked.

A radius of 4 means 2,081 variants of 64 bits. They are not shuffled one by one: the
variants are dealt out by their lowest bits, so a fingerprint is sent once to each value
of those bits that its variants can take, and the task that holds the value enumerates
and sorts the variants belonging there. The links of a task are reduced to a spanning
forest before they leave it, and groups are joined by star contractions over links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored, text_or_empty

BITS = 64
SEED = 42
#: Variants that one task enumerates at a time (8 bytes each).
VARIANTS_AT_ONCE = 2_000_000
#: Variants meant for each value of the dealing bits; sets how many bits deal.
VARIANTS_PER_CELL = 2_000_000
MAX_DEALING_BITS = 24


def simhash(text: bytes, width: int) -> int:
    """64-bit SimHash of the ``width``-word shingles of ``text``, lower-cased in A-Z.

    A bit is set if it is set in over half the shingle hashes. Fewer words than
    ``width`` form one shingle; no words give 0.
    """
    words = text.lower().split()  # on bytes: ASCII white space, and only A-Z change
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - width + 1, 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, last)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, 255):  # 255 ones fit a byte
        bits = np.unpackbits(hashes[at:at + 255].astype("<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def simhash_column(text: str, width: int):
    """The SimHash of a text column as a signed long."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = [simhash(t.as_py(), width) for t in texts.cast(pa.binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))
    return fingerprint(text_or_empty(text))


def _flips(bits: int, most: int) -> np.ndarray:
    """Every mask over ``bits`` bits with at most ``most`` ones."""
    return np.array([sum(1 << b for b in ones) for k in range(most + 1)
                     for ones in combinations(range(bits), k)], np.uint64)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest node linked to it through the pairs (a, b)."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if (x == y).all():
            return root
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def _pairs(fps: np.ndarray, spent: np.ndarray, at: np.ndarray, bit: int, radius: int
           ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints to link, by the variants whose lowest ``bit`` bits are given.

    ``spent`` counts the bits in which each fingerprint already differs there. Too many
    variants for memory are split by the next bit.
    """
    half = (radius + 1) // 2
    masks = [_flips(BITS - bit, half - s) if bit < BITS else np.zeros(1, np.uint64)
             for s in range(half + 1)]
    if bit < BITS and sum((spent == s).sum() * len(m) for s, m in enumerate(masks)) > VARIANTS_AT_ONCE:
        for value in (0, 1):
            cost = spent + (((fps >> np.uint64(bit)) & np.uint64(1)) != value)
            rest = cost <= half
            yield from _pairs(fps[rest], cost[rest], at[rest], bit + 1, radius)
        return
    high = fps >> np.uint64(bit) if bit < BITS else np.zeros_like(fps)
    groups = [(np.flatnonzero(spent == s), m) for s, m in enumerate(masks)]
    variants = np.concatenate([(high[who][:, None] ^ m).ravel() for who, m in groups])
    ranked = np.sort(variants)
    shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    if not len(shared):
        return
    mark = np.zeros(1 << 20, bool)  # sieves out most variants that nothing shares
    spread = np.uint64(0x9E3779B97F4A7C15)
    mark[(shared * spread) >> np.uint64(44)] = True
    found = np.flatnonzero(mark[(variants * spread) >> np.uint64(44)])
    place = np.searchsorted(shared, variants[found]).clip(max=len(shared) - 1)
    found, place = (x[shared[place] == variants[found]] for x in (found, place))
    owner = np.concatenate([np.repeat(who, len(m)) for who, m in groups])[found]
    away = spent[owner] + np.bitwise_count(variants[found] ^ high[owner])
    # The fingerprint nearest to a variant links all others that share it.
    order = np.lexsort((owner, away, place))
    owner, place = owner[order], place[order]
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    head = owner[np.repeat(heads, np.diff(np.append(heads, len(place))))]
    near = (np.bitwise_count(fps[head] ^ fps[owner]) <= radius) & (head != owner)
    yield at[head[near]], at[owner[near]]


def _cell_links(bits: int, radius: int):
    """The links found among the fingerprints dealt to one value of the lowest ``bits``."""
    low = np.uint64((1 << bits) - 1)

    def links(key: tuple, table: pa.Table) -> pa.Table:
        fps = np.unique(table.column("fp").to_numpy().view(np.uint64))
        spent = np.bitwise_count((fps & low) ^ np.uint64(key[0].as_py())).astype(np.int64)
        root = np.arange(len(fps))
        for a, b in _pairs(fps, spent, np.arange(len(fps)), bits, radius):
            both = np.arange(len(fps))
            root = _forest(np.concatenate([a, both]), np.concatenate([b, root]), len(fps))
        child = np.flatnonzero(root != np.arange(len(fps)))
        return pa.table({"a": fps[child].view(np.int64), "b": fps[root[child]].view(np.int64)})
    return links


def near_fingerprints(fps: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect every two distinct fingerprints ``fp`` within ``radius`` bits.

    Not every such pair is listed, but each is joined by a path of links.
    """
    half = (radius + 1) // 2
    total = max(fps.count(), 1) * len(_flips(BITS, half))
    bits = min(max(ceil(log2(total / VARIANTS_PER_CELL)), 0), MAX_DEALING_BITS) if total else 0
    masks = [int(m) for m in _flips(bits, half)]
    cell = F.col("fp").bitwiseAND(F.lit((1 << bits) - 1).cast("long"))
    dealt = fps.select("fp", F.explode(F.lit(masks).cast("array<long>")).alias("mask")) \
        .select(cell.bitwiseXOR(F.col("mask")).alias("cell"), "fp")
    return dealt.groupBy("cell").applyInArrow(_cell_links(bits, radius), "a long, b long")


def connect(links: DataFrame) -> DataFrame:
    """For each linked node (``node``) the smallest node of its component (``root``).

    Alternates the large-star and small-star contractions until the links stay the same;
    every step is written out, so the lineage stays short.
    """
    def state(edges: DataFrame):
        return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "links")
    seen = state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = stored(large.distinct(), "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
            F.col("m").alias("v"))
        edges = stored(small.distinct(), "small-star")
        now = state(edges)
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = now


def _components(marked: DataFrame, radius: int) -> DataFrame:
    """Each distinct ``fp`` of ``marked`` with the smallest ``best`` in its component."""
    fps = stored(marked.groupBy("fp").agg(F.min("best").alias("best")), "fingerprints")
    roots = connect(near_fingerprints(fps.select("fp"), radius))
    rooted = fps.join(roots, fps["fp"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "best")
    least = rooted.groupBy("root").agg(F.min("best").alias("best"))
    return rooted.drop("best").join(least, "root").select("fp", "best")


def _rank(id_col: str):
    """Identifiers in ascending order, nulls last."""
    return F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"))


def mark_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, text: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """Identifier, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows are linked if the SimHashes of their ``width``-word shingles differ in at most
    ``radius`` bits; ``component_id`` is the smallest identifier reachable through links,
    null only if all are null. A null or blank text has fingerprint 0 and is linked like
    any other. Other columns are ignored.
    """
    marked = stored(docs.select(docs[id_col].alias("id"), simhash_column(text, width).alias("fp")),
                    "simhash")
    found = _components(marked.select("fp", _rank("id").alias("best")), radius)
    return marked.join(found, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("best.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4, text: str = "text",
                         id_col: str = "doc_id") -> DataFrame:
    """The input with one row of each component, that with the smallest identifier.

    Columns are unchanged; of rows that repeat that identifier one stays.
    """
    numbered = stored(docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id"),
        simhash_column(text, width).alias("fp"),
        F.monotonically_increasing_id().alias("row")), "simhash-rows")
    best = F.struct(_rank("id").alias("rank"), F.col("row"))
    found = _components(numbered.select("fp", best.alias("best")), radius)
    stays = found.select(F.col("best.row").alias("row")).distinct()
    return numbered.join(stays, "row", "left_semi").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the smallest ``doc_id`` linked to it."""
    return mark_near_duplicates(read_corpus(spark, data_dir, "documents"), width=4, radius=4)
