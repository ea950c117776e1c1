"""The main text of web pages, separated from boilerplate by a minimum cut.

Each text block of a page is judged by a classifier. Its verdict becomes the price of
labelling the block otherwise: the capacity of the block's link to one of two terminals.
Blocks that follow each other, and more so those near each other in the document tree, are
linked by the price of labelling them differently. The cheapest labelling is a minimum cut,
found as a maximum flow, so a short paragraph stays with the article around it.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starboard.llm.page_blocks import FEATURES, Block, block_features, page_blocks
from starboard.llm.page_examples import example_pages
from starboard.llm.tables import read_corpus, text_or_empty, without

#: Price of different labels for neighbours, and for like elements of one parent.
ADJACENT, SIBLINGS = 1.0, 1.0
#: Bytes of text handed to Spark at a time.
BATCH_BYTES = 4 << 20


def train_classifier(pages: Iterator[tuple[str, set[str]]] | None = None, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression that tells the blocks of articles from others.

    ``pages`` are (html, texts of its article), by default made-up pages of many layouts.
    """
    rows, labels = [], []
    for html, wanted in pages or example_pages():
        blocks = page_blocks(html)
        rows.append(block_features(blocks))
        labels += [b.text in wanted for b in blocks]
    x, y, weights = np.concatenate(rows), np.array(labels, float), np.zeros(len(FEATURES))
    for _ in range(25):  # Newton's method
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - penalty * weights
        weights += np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(weights)), slope)
    return weights


def block_links(blocks: list[Block]) -> list[dict[int, float]]:
    """For each block, its neighbours with the price of labelling them differently."""
    links: list[dict[int, float]] = [{} for _ in blocks]

    def link(i: int, j: int, price: float) -> None:
        links[i][j] = links[j][i] = links[i].get(j, 0) + price

    last: dict[tuple[int, str], int] = {}
    for i, block in enumerate(blocks):
        if i:
            a, b, steps = blocks[i - 1].element, block.element, 0
            while a is not b:  # steps through the tree from one to the other
                steps += 1
                if a.depth >= b.depth:
                    a = a.parent
                else:
                    b = b.parent
            link(i - 1, i, ADJACENT / max(steps, 1))
        kind = id(block.element.parent), block.element.tag
        if kind in last:
            link(last[kind], i, SIBLINGS)
        last[kind] = i
    return links


def minimum_cut(votes: list[float], links: list[dict[int, float]]) -> list[bool]:
    """The labels that cost least: a label against a node's vote costs the vote's size, and
    different labels for linked nodes cost their link.

    Flow goes from nodes voting yes to the nearest ones voting no. A region from which no
    flow gets out is labelled yes and never looked at again.
    """
    left, room, closed = list(votes), [dict(near) for near in links], [False] * len(votes)
    for start in range(len(votes)):
        while left[start] > 1e-9 and not closed[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                at = queue.popleft()
                for near, free in room[at].items():
                    if free > 1e-9 and near not in came and not closed[near]:
                        came[near] = at
                        if left[near] < -1e-9:
                            end = near
                            break
                        queue.append(near)
            if end is None:
                for at in came:
                    closed[at] = True
                break
            path, flow = [], min(left[start], -left[end])
            while end != start:
                path.append((came[end], end))
                flow = min(flow, room[came[end]][end])
                end = came[end]
            left[start] -= flow
            left[path[0][1]] += flow
            for a, b in path:
                room[a][b] -= flow
                room[b][a] += flow
    return closed


def main_text(html: str, weights: np.ndarray) -> str:
    """The blocks of the page's article, one a line."""
    blocks = page_blocks(html)
    if not blocks:
        return ""
    votes = (block_features(blocks) @ weights).tolist()
    return "\n".join(b.text for b, kept in zip(blocks, minimum_cut(votes, block_links(blocks))) if kept)


def _extract(weights: np.ndarray, html: str) -> Callable:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, size, start = [], 0, 0
            pages, others = batch.column(html), [i for i, n in enumerate(batch.schema.names) if n != html]
            for i, page in enumerate(pages):
                texts.append(main_text(page.as_py(), weights))
                size += len(texts[-1])
                if size > BATCH_BYTES or i + 1 == len(pages):
                    part = batch.slice(start, len(texts))
                    columns = [*[part.column(c) for c in others], pa.array(texts, pa.string()),
                               pa.array(map(len, texts), pa.int64())]
                    yield pa.RecordBatch.from_arrays(
                        columns, [*[batch.schema.names[c] for c in others], "text", "n_chars"])
                    texts, size, start = [], 0, i + 1
    return extract


def extract_main_text(pages: DataFrame, html: str = "html", weights: np.ndarray | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of each page, and its length ``n_chars`` in
    place of the html.

    Menus, headers, footers, sidebars, notices, adverts, forms and readers' comments are left
    out. A null or empty page, and one without any article, has an empty text. Rows may
    repeat; columns named like the new ones are replaced. ``weights`` come from
    ``train_classifier``, which runs on made-up pages without them. An empty table gives an
    empty result.
    """
    weights = train_classifier() if weights is None else weights
    kept = without(pages, ["text", "n_chars", html])
    rows = pages.select(*[pages[c] for c in kept.columns], text_or_empty(html).alias("_html"))
    schema = T.StructType([*kept.schema.fields, T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])
    return rows.mapInArrow(_extract(weights, "_html"), schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
