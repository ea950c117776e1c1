"""Similarity digests of whole documents, made of their most improbable features.

A feature is a window of 64 bytes. Its entropy says how common it is: windows are ranked by
how rarely their entropy occurs in the corpus. A feature that has the best rank in many of
the neighbourhoods around it stands for its part of the text; those features are hashed into
a chain of Bloom filters. Two digests are compared by the bits their filters share, less the
number expected by chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored, text_or_empty

#: Bytes in a feature, and features in a neighbourhood.
FEATURE = 64
#: Neighbourhoods in which a selected feature has the best rank.
POPULAR = 16
#: Bits of a filter, hashes for each feature, and features in a filter.
FILTER_BITS, HASHES, FILTER_FEATURES = 2_048, 5, 160
#: Classes into which entropies fall.
CLASSES = 256
#: Text bytes ranked at a time.
BLOCK = 1 << 20
#: Count times its logarithm, for the entropy of a window.
SCALE = 1 << 10
WEIGHT = np.array([round(n * np.log2(max(n, 1)) * SCALE) for n in range(FEATURE + 1)], np.int64)


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Entropy class of the feature that begins at each byte, for all whole features."""
    n = len(data) - FEATURE + 1
    if n <= 0:
        return np.zeros(0, np.uint8)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, FEATURE):  # equal bytes among the 63 before and after
        same = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += same
        after[:-step] += same
    gain = np.diff(WEIGHT)
    change = gain[before[FEATURE:]] - gain[after[:n - 1]]  # a byte enters, one leaves
    first = WEIGHT[np.bincount(data[:FEATURE], minlength=256)].sum()
    order = np.concatenate([[first], first + np.cumsum(change)])
    return ((WEIGHT[FEATURE] - order) * (CLASSES - 1) // WEIGHT[FEATURE]).astype(np.uint8)


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array, where each begins, and whether a feature begins at a byte."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    inside = np.ones(int(sizes.sum()), bool)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        inside[max(start, start + size - FEATURE + 1):start + size] = False
    return np.frombuffer(b"".join(texts), np.uint8), starts, inside


def _count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each entropy class occurs in the texts of a partition."""
    total = np.zeros(CLASSES, np.int64)
    for batch in batches:
        data, _, inside = _joined(batch.column("text").cast(pa.binary()).to_pylist())
        for at in range(0, len(data), BLOCK):
            found = entropy_classes(data[at:at + BLOCK + FEATURE - 1])[:BLOCK]
            total += np.bincount(found[inside[at:at + len(found)]], minlength=CLASSES)
    yield pa.record_batch([pa.array(np.arange(CLASSES)), pa.array(total)], ["class", "n"])


def entropy_ranks(docs: DataFrame, text: str = "text") -> list[int]:
    """Rank of each entropy class over all texts, from 0 for the rarest."""
    counts = (docs.select(text_or_empty(text).alias("text")).mapInArrow(_count_classes, "class long, n long")
              .groupBy("class").agg(F.sum("n").alias("n")).collect())  # one row for each class
    by_class = dict.fromkeys(range(CLASSES), 0) | {r["class"]: r.n for r in counts}
    rarest = sorted(by_class, key=lambda c: (by_class[c], c))
    return [rarest.index(c) for c in range(CLASSES)]


def _popular(data: np.ndarray, inside: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the features that stand for their part of the text."""
    found, near, bits = [], FEATURE - 1, 21
    none = np.iinfo(np.int32).max
    for at in range(0, len(data), BLOCK):
        low, high = max(at - near, 0), min(at + BLOCK + 2 * near, len(data))
        rank = ranks[entropy_classes(data[low:high])].astype(np.int32)
        best = np.full(len(rank) + 2 * near, none, np.int32)
        place = np.arange(len(rank), dtype=np.int32)
        best[near:near + len(rank)] = np.where(inside[low:low + len(rank)], rank << bits | place, none)
        for step in (1, 2, 4, 8, 16, 32):  # the least of 64 features in a row
            best = np.minimum(best[:-step], best[step:])
        wins = np.bincount(best[best < none] & ((1 << bits) - 1), minlength=len(rank))
        chosen = np.flatnonzero(wins >= POPULAR) + low
        found.append(chosen[(chosen >= at) & (chosen < at + BLOCK)])
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def digests(texts: list[bytes], ranks: np.ndarray) -> list[np.ndarray]:
    """The filters of each text, one row of bytes each; none for an empty text.

    A text shorter than a feature is one feature.
    """
    data, starts, inside = _joined(texts)
    places = _popular(data, inside, ranks)
    cuts = np.searchsorted(places, np.append(starts, len(data)))
    result = []
    for text, start, a, b in zip(texts, starts.tolist(), cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        at = (places[a:b] - start).tolist() or [0] * bool(text)
        hashes = np.array([xxhash.xxh64_intdigest(text[p:p + FEATURE]) for p in at], np.uint64)
        hashes = hashes[np.sort(np.unique(hashes, return_index=True)[1])]  # repeats count once
        bits = np.zeros((-(-len(hashes) // FILTER_FEATURES), FILTER_BITS), np.uint8)
        link = np.arange(len(hashes)) // FILTER_FEATURES
        for k in range(HASHES):
            bits[link, ((hashes >> np.uint64(11 * k)) % FILTER_BITS).astype(np.int64)] = 1
        result.append(np.packbits(bits, axis=1))
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bits shared by two digests beyond chance, from 0 to 1; 1 for two empty ones.

    Each filter of the shorter digest counts with its best partner in the other.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    a, b = (a, b) if len(a) <= len(b) else (b, a)
    ones = [np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (a, b)]
    total = 0.0
    for part, size in zip(a, ones[0].tolist(), strict=True):
        shared = np.bitwise_count(part & b).sum(axis=1, dtype=np.int64)
        most, chance = np.minimum(size, ones[1]), size * ones[1] / FILTER_BITS
        total += float(np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max()) * size
    return total / int(ones[0].sum())


def as_text(digest: np.ndarray) -> str:
    return base64.b64encode(digest.tobytes()).decode()


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


PAIR = pa.schema([("id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                  ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                  ("near_edited", pa.float64()), ("near_next", pa.float64()), ("part", pa.int32()),
                  ("is_first", pa.bool_()), ("text", pa.string())])
PAIR_DDL = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, " \
           "near_edited double, near_next double, part int, is_first boolean, text string"


def _compared(ids: list, texts: list[str], ranks: np.ndarray) -> list[dict]:
    """Each text but the last with its edited form and the one that follows."""
    changed = [edited(a, b).encode() for a, b in zip(texts, texts[1:])]
    found = digests([t.encode() for t in texts] + changed, ranks)
    own, new = found[:len(texts)], found[len(texts):]
    return [{"id": ids[i], "n_chars": len(texts[i]), "edited_sha256": hashlib.sha256(changed[i]).hexdigest(),
             "fingerprint": as_text(own[i]), "edited_fingerprint": as_text(new[i]),
             "near_edited": likeness(own[i], new[i]), "near_next": likeness(own[i], own[i + 1])}
            for i in range(len(texts) - 1)]


def _compare_neighbours(ranks: list[int]):
    """Compare the rows of a sorted partition; its first and last text are passed on."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, part = np.array(ranks), TaskContext.get().partitionId()
        ids, texts, size, begun = [], [], 0, False
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if not begun:
                    begun = True
                    yield pa.RecordBatch.from_pylist([{"part": part, "is_first": True, "text": text}], PAIR)
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= BLOCK // 2 and len(texts) > 1:
                    yield pa.RecordBatch.from_pylist(_compared(ids, texts, rank), PAIR)
                    ids, texts, size = ids[-1:], texts[-1:], len(texts[-1])
        if texts:
            yield pa.RecordBatch.from_pylist([
                *_compared(ids, texts, rank),
                {"id": ids[-1], "part": part, "is_first": False, "text": texts[-1]}], PAIR)
    return compare


def _compare_pairs(ranks: list[int]):
    """Compare the last text of each partition with the first of the one that follows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = [row["text"], row["following"]]
                yield pa.RecordBatch.from_pylist(_compared([row["id"]] * 2, texts, np.array(ranks)), PAIR)
    return compare


def fingerprint_neighbours(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Digests of every document and of an edited form, and how alike they are.

    Documents follow each other by descending identifier (nulls last, ties by text), the
    first after the last. The edited form has the last half of its characters replaced by
    the beginning of the next document. Columns: the identifier, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (0 to 1). A null text counts as empty; other columns are ignored.
    """
    ranks = entropy_ranks(docs, text)
    order = [F.desc_nulls_last("id"), F.xxhash64("text"), F.col("text")]
    rows = docs.select(docs[id_col].cast("long").alias("id"), text_or_empty(text).alias("text"))
    found = stored(rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
                   .mapInArrow(_compare_neighbours(ranks), PAIR_DDL), "fingerprints")
    # One row per partition for the order of the partitions, texts joined to it by number.
    parts = found.where("is_first").select("part")
    by_part = Window.orderBy("part")
    following = parts.select("part", F.coalesce(F.lead("part").over(by_part), F.min("part").over(
        Window.partitionBy())).alias("next"))
    ends = (found.where("NOT is_first").select("id", "part", "text").join(following, "part")
            .join(found.where("is_first").select(F.col("part").alias("next"), F.col("text").alias("following")),
                  "next"))
    last = ends.mapInArrow(_compare_pairs(ranks), PAIR_DDL)
    return found.where("part IS NULL").unionByName(last).select(
        F.col("id").alias(id_col), *PAIR.names[1:7])


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents, compared with edited forms and with their neighbours."""
    return fingerprint_neighbours(read_corpus(spark, data_dir, "documents"))
