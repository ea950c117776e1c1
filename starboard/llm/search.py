"""Ranked lexical search of many items against all documents.

Documents are read twice. The first pass keeps, of each, its length and how often it holds
terms of the items; from these come the document frequencies. The second pass ranks. Each
task builds a hierarchy over some thousand documents at a time and one over the items, whose
nodes hold the largest value of every term below them. The product of two nodes' values
bounds all scores between them, so the pair is left out at once if the bound stays below the
weakest score that any of its items still keeps. What is left out cannot be among the best,
and the result is exact. Each task returns its best documents of each item.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.llm.tables import read_corpus, stored

#: Items searched for in one pass over the documents, and characters of their texts.
ITEMS_AT_ONCE, CHARS_AT_ONCE = 5_000, 4_000_000
#: Documents whose terms are counted before they are handed on.
DOCS_AT_ONCE = 500
#: Numbers in the matrix of term values that a task holds.
CELLS = 1 << 21
#: Documents and items in the lowest nodes of their hierarchies.
DOC_LEAF, ITEM_LEAF = 16, 8
#: Children of a node above.
FANOUT = 8
#: Bound of a term's value in a document.
MOST = 1_000_000
NO_ID = np.iinfo(np.int64).max
#: Of each UTF-8 byte: itself if it belongs to a term, lower-case for A-Z, else a blank.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def split_terms(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8: runs of digits, A-Z, a-z and all characters beyond ASCII,
    with only A-Z lower-cased."""
    return text.translate(TERM_BYTES).split()


def _term_counts(ids: dict[bytes, int]) -> Callable:
    """Reads (doc_id, text) and returns (doc_id, n, terms, counts) of texts with any term."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(start, DOCS_AT_ONCE)
                docs, lengths, terms, counts = [], [], [], []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").cast(pa.binary())):
                    found = split_terms(text.as_py() or b"")
                    if found:
                        held = Counter(map(ids.get, found))
                        held.pop(None, None)
                        docs.append(doc_id)
                        lengths.append(len(found))
                        terms.append(np.fromiter(held.keys(), np.int32, len(held)))
                        counts.append(np.fromiter(held.values(), np.int64, len(held)))
                yield pa.record_batch([
                    pa.array(docs, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                    pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n", "terms", "counts"])
    return read


class ItemNode:
    """Some items with the largest value of each term among them."""

    def __init__(self, values: np.ndarray, items: np.ndarray, children: tuple[ItemNode, ...] = ()):
        self.items, self.children, held = items, children, values[items]
        self.terms = np.flatnonzero(held.any(axis=0))
        self.values = held[:, self.terms]
        self.most = self.values.max(axis=0)


def item_tree(values: np.ndarray) -> tuple[ItemNode, list[ItemNode]]:
    """Root and leaves of a hierarchy over items; each leaf has an item and those most like it."""
    rest, leaves = np.arange(len(values)), []
    while len(rest):
        terms = np.flatnonzero(values[rest[0]])
        like = values[np.ix_(rest, terms)] @ values[rest[0], terms]
        order = np.argsort(-like, kind="stable")
        leaves.append(ItemNode(values, rest[order[:ITEM_LEAF]]))
        rest = rest[np.sort(order[ITEM_LEAF:])]
    nodes = leaves
    while len(nodes) > 1:
        groups = [tuple(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)]
        nodes = [ItemNode(values, np.concatenate([n.items for n in g]), g) for g in groups]
    return nodes[0], leaves


class Best:
    """The ``k`` best documents of each item so far: highest score, then smallest id."""

    def __init__(self, items: int, k: int, kind: type):
        self.scores = np.zeros((items, k), kind)
        self.ids = np.full((items, k), NO_ID)

    def weakest(self, items: np.ndarray) -> np.ndarray:
        """The least score with which a document could join the best of each item."""
        return np.maximum(self.scores[items, -1], 1)

    def add(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        joins = (scores >= self.weakest(items)[:, None]).any(axis=1)
        items = items[joins]
        scores = np.concatenate([self.scores[items], scores[joins]], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[items] = np.take_along_axis(scores, order, axis=1)
        self.ids[items] = np.take_along_axis(ids, order, axis=1)


def _search(best: Best, root: ItemNode, leaves: list[ItemNode], values: np.ndarray, ids: np.ndarray) -> None:
    """Add the documents with these term values to the best of each item."""
    # Documents alike to the same items stand together, so that bounds are tight.
    like = np.array([values[:, leaf.terms] @ leaf.most for leaf in leaves])
    order = np.lexsort((-like.max(axis=0), like.argmax(axis=0)))
    values, ids = values[order], ids[order]
    levels = [np.maximum.reduceat(values, np.arange(0, len(values), DOC_LEAF), axis=0)]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))

    _visit(best, root, levels, len(levels) - 1, np.arange(len(levels[-1])), values, ids)


def _visit(best: Best, node: ItemNode, levels: list[np.ndarray], level: int, nodes: np.ndarray,
           values: np.ndarray, ids: np.ndarray) -> None:
    """Search below these document nodes of a level for the items of a node."""
    bounds = levels[level][np.ix_(nodes, node.terms)] @ node.most
    for at in nodes[np.argsort(-bounds, kind="stable")][:(bounds >= best.weakest(node.items).min()).sum()]:
        for child in node.children:
            _visit(best, child, levels, level, np.array([at]), values, ids)
        if not node.children and level:
            below = np.arange(at * FANOUT, min((at + 1) * FANOUT, len(levels[level - 1])))
            _visit(best, node, levels, level - 1, below, values, ids)
        elif not node.children:
            able = levels[0][at, node.terms] @ node.values.T >= best.weakest(node.items)
            if able.any():
                docs = slice(at * DOC_LEAF, (at + 1) * DOC_LEAF)
                best.add(node.items[able], node.values[able] @ values[docs, node.terms].T, ids[docs])


def _rank(items: list[Counter], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable:
    """Reads term counts of documents and returns a task's best documents of each item."""
    held = [i for i, terms in enumerate(items) if terms]
    wanted = np.zeros((len(held), len(weights)), np.int64)
    for row, i in enumerate(held):
        wanted[row, list(items[i])] = np.fromiter(items[i].values(), np.int64) * weights[list(items[i])]
    # Products of floats are quicker, and exact as long as all sums stay below 2**53.
    kind = float if wanted.sum(axis=1).max() < 2**53 / MOST else np.int64

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (root, leaves), best = item_tree(wanted.astype(kind)), Best(len(held), k, kind)
        at_once = max(CELLS // len(weights), DOC_LEAF)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                lists = part.column("terms")
                rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(False))
                tf = part.column("counts").flatten().to_numpy()
                length = 100 - 25 + 25 * part.column("n").to_numpy() * n_docs // n_terms
                values = np.zeros((len(lists), len(weights)), kind)
                values[rows, lists.flatten().to_numpy()] = 1000 * MOST * tf // (1000 * tf + 12 * length[rows])
                _search(best, root, leaves, values, part.column("doc_id").fill_null(NO_ID).to_numpy())
        item, place = np.nonzero(best.scores)
        ids = best.ids[item, place]
        yield pa.record_batch([pa.array(np.array(held)[item], pa.int32()), pa.array(ids, mask=ids == NO_ID),
                               pa.array(best.scores[item, place].astype(np.int64))], names=["item", "doc_id", "score"])
    return rank


def _rank_batch(docs: DataFrame, texts: list[str], k: int) -> DataFrame | None:
    """The best documents for each text as (item: its place in the list, rank, doc_id, score)."""
    terms = [Counter(split_terms((t or "").encode())) for t in texts]
    ids = {t: i for i, t in enumerate(sorted(set().union(*terms)))}
    if not ids:
        return None
    counted = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _term_counts(ids), "doc_id long, n long, terms array<int>, counts array<long>"), "terms")
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    holding = np.zeros(len(ids))
    # One row for each term of these items.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding], np.int64)
    items = [Counter({ids[t]: c for t, c in found.items()}) for found in terms]
    found = counted.where(F.size("terms") > 0).mapInArrow(
        _rank(items, weights, n_docs, n_terms, k), "item int, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, equal scores by
    ascending ``doc_id`` (null last), as (item_id, rank, doc_id, score).

    A document scores the sum, over the item's terms with repeats, of the term's rarity times
    its frequency in the document, damped and related to the document's length (BM25 in whole
    numbers). Every row of ``docs`` (doc_id, text) and ``items`` (item_id, text) counts, also
    repeated ones; a null text has no terms. Items are read in bounded batches, with two
    passes over the documents for each. Without items or documents the result is empty.
    """
    spark = docs.sparkSession
    schema = items.select("item_id").schema
    for name, kind in (("rank", T.IntegerType()), ("doc_id", T.LongType()), ("score", T.LongType())):
        schema = schema.add(name, kind)
    result = spark.createDataFrame([], schema)
    rows = items.select("item_id", "text").toLocalIterator()
    while batch := _next_batch(rows):
        ranked = _rank_batch(docs, [r.text for r in batch], k)
        if ranked is not None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(batch)],
                                          T.StructType([T.StructField("item", T.IntegerType()), schema["item_id"]]))
            result = result.unionByName(ranked.join(F.broadcast(names), "item").select(*schema.names))
    return result


def _next_batch(rows: Iterator) -> list:
    """The next items, as many as one pass takes."""
    batch, chars = [], 0
    while len(batch) < ITEMS_AT_ONCE and chars < CHARS_AT_ONCE and (row := next(rows, None)):
        batch.append(row)
        chars += len(row.text or "")
    return batch


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each text of the benchmark table."""
    return rank_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
