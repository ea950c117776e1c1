"""Toxicity by compression distance.

Two zstandard dictionaries are made, one of ordinary text and one of the passages that
set toxic text apart from it. A text is read in overlapping windows; each window is
compressed with the ordinary dictionary alone and with the toxic one added, and the bytes
saved say how close the window is to toxic text. A logistic curve, calibrated on labelled
documents that are in no dictionary, turns the savings of all windows into a score.

Before that, every byte is replaced by a hash of its word up to there, so that texts match
where their words begin alike. Otherwise an insult made of syllables that are common inside
other words would compress as well as ordinary text.

The model is fitted on the driver over a bounded sample of labelled documents
(``SAMPLE_DOCS``). Scoring reads every whole text, wherever it lies.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starboard.llm.tables import read_corpus, text_or_empty, without

#: Labelled documents fetched to fit a model; the smallest hashes of the identifier.
SAMPLE_DOCS = 8_000
#: Window length and step in bytes.
WINDOW, STEP = 64, 48
#: Pieces of 256 bytes of ordinary text that its dictionary is trained on at most, drawn at random.
ORDINARY_PIECES = 30_000
#: Sizes of the dictionaries in bytes.
ORDINARY_BYTES, TOXIC_BYTES = 32_768, 4_096
#: A passage sets toxic text apart if its 5-byte pieces occur in at least this share of the
#: toxic documents, and so many times as densely as in the ordinary ones.
PIECE, LEAST_SHARE, LEAST_LIFT = 5, 0.02, 8
PIECE_BITS = 22
#: Toxic documents that hold a passage of the toxic dictionary, at least.
LEAST_DOCS = 3
#: Bytes whose words are hashed at once.
CODED_BYTES = 1 << 20
#: One of so many sampled documents calibrates; the others train the dictionaries.
CALIBRATES = 3


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _word_hashes(text: bytes) -> bytes:
    """For each byte, one byte that stands for its word from the beginning up to there."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    at = np.arange(len(raw))
    begin = np.maximum.accumulate(np.where(np.r_[True, raw[:-1] == ord(" ")], at, 0))
    each = _mixed(raw << np.uint64(32) | (at - begin).astype(np.uint64))
    upto = np.cumsum(each, dtype=np.uint64)
    return (_mixed(upto - (upto - each)[begin]) >> np.uint64(56)).astype(np.uint8).tobytes()


def _coded(text: bytes) -> bytes:
    """The text in lower case with single blanks, as hashes of its words."""
    text, parts, start = b" ".join(text.lower().split()), [], 0
    while start < len(text):
        end = start + CODED_BYTES
        if end < len(text):  # between words, unless one is longer than that
            end = text.rfind(b" ", start, end) + 1 or end
        parts.append(_word_hashes(text[start:end]))
        start = end
    return b"".join(parts)


def _pieces(text: bytes) -> np.ndarray:
    """Hash of the piece that begins at each byte."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint64)
    n = max(len(raw) - PIECE + 1, 0)
    packed = np.zeros(n, np.uint64)
    for i in range(PIECE):
        packed |= raw[i:i + n] << np.uint64(8 * i)
    return ((packed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - PIECE_BITS)).astype(np.int64)


def _counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """In how many texts each piece occurs, and how many times in all."""
    docs, times = np.zeros(1 << PIECE_BITS, np.int32), np.zeros(1 << PIECE_BITS, np.int32)
    for text in texts:
        pieces, n = np.unique(_pieces(text), return_counts=True)
        docs[pieces] += 1
        times[pieces] += n.astype(np.int32)
    return docs, times


def _distinct_passages(toxic: list[bytes], ordinary: list[bytes]) -> bytes:
    """The passages of toxic texts made of pieces that ordinary text lacks, commonest last."""
    (docs, times), (_, elsewhere) = _counts(toxic), _counts(ordinary)
    lift = LEAST_LIFT * sum(map(len, toxic)) / max(sum(map(len, ordinary)), 1)
    telling = (docs >= max(LEAST_SHARE * len(toxic), LEAST_DOCS)) & (times > lift * (elsewhere + 0.5))
    held = Counter()
    for text in toxic:
        begins = telling[_pieces(text)]
        inside = np.zeros(len(text) + 2, np.int8)
        for i in range(PIECE):
            inside[1 + i:1 + i + len(begins)] |= begins
        edges = np.flatnonzero(np.diff(inside)).tolist()
        held.update({text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)})
    return b"".join(sorted((p for p, n in held.items() if n >= LEAST_DOCS), key=lambda p: (held[p], p)))


def _train(samples: list[bytes], size: int) -> bytes:
    """A dictionary's content; too few samples for training are used as they are."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:]


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=WINDOW, dict_size=len(content), min_match=5, write_content_size=False,
        write_dict_id=False, write_checksum=False)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and calibration; without dictionaries ``base`` is every score."""

    base: float
    ordinary: bytes = b""
    toxic: bytes = b""
    curve: tuple[tuple[float, ...], ...] = ()

    def features(self, text: bytes) -> list[float]:
        """How much the toxic dictionary saves over all windows of a coded text."""
        alone, added = _compressor(self.ordinary), _compressor(self.ordinary + self.toxic)
        windows = [text[i:i + WINDOW] for i in range(0, max(len(text) - WINDOW + STEP, 1), STEP)]
        saved = np.array([len(alone(w)) - len(added(w)) for w in windows])
        over = [(saved > k).sum() for k in (0, 1, 2, 4, 6)]
        return [saved.mean(), saved.max(), *(n / len(saved) for n in over[:4]), *np.log1p(over[2:])]

    def score(self, text: bytes) -> float:
        """Between 0 and 1; higher means more likely toxic."""
        if not self.curve:
            return self.base
        mean, scale, weights = map(np.array, self.curve)
        at = ((np.array(self.features(_coded(text))) - mean) / scale) @ weights[:-1] + weights[-1]
        return float(1 / (1 + np.exp(-np.clip(at, -30, 30))))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], ...]:
    """Logistic regression by Newton steps: feature means, scales, and weights with bias."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z, ridge = np.c_[(x - mean) / scale, np.ones(len(x))], 1e-3 * len(x)
    weights = np.zeros(z.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        slope = (z.T * (p * (1 - p) + 1e-6)) @ z + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(slope, z.T @ (p - y) + ridge * weights)
    return tuple(mean.tolist()), tuple(scale.tolist()), tuple(weights.tolist())


def fit_texts(texts: list[bytes], toxic: list[int]) -> ToxicityModel:
    """A model of labelled texts. With one class only, its label is every score; with no
    texts the score is 0."""
    base = float(np.mean(toxic)) if toxic else 0.0
    if base in (0.0, 1.0):
        return ToxicityModel(base)
    place, calibrates = [0, 0], []
    for label in toxic:  # both classes are dealt alike
        place[label] += 1
        calibrates.append(place[label] % CALIBRATES == 0)
    coded = [_coded(t) for t in texts]
    sides = [[t for t, y, c in zip(coded, toxic, calibrates, strict=True) if y == label and not c]
             for label in (0, 1)]
    ordinary = [t[i:i + 256] for t in sides[0] for i in range(0, len(t), 256)]
    np.random.default_rng(0).shuffle(ordinary)
    model = ToxicityModel(base, _train(ordinary[:ORDINARY_PIECES], ORDINARY_BYTES),
                          _distinct_passages(sides[1], sides[0])[-TOXIC_BYTES:])
    if not any(calibrates) or len({y for y, c in zip(toxic, calibrates, strict=True) if c}) < 2:
        calibrates = [True] * len(texts)
    x = np.array([model.features(t) for t, c in zip(coded, calibrates, strict=True) if c])
    y = np.array([y for y, c in zip(toxic, calibrates, strict=True) if c])
    return ToxicityModel(base, model.ordinary, model.toxic, _calibrate(x, y))


def fit_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", id_col: str = "doc_id",
                 label: str = "toxic", most: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on at most ``most`` labelled documents.

    Null labels and identifiers, and documents labelled both ways, are left out.
    """
    known = (labels.where(labels[id_col].isNotNull() & labels[label].isin(0, 1))
             .groupBy(labels[id_col].alias("_id"))
             .agg(F.min(label).alias("_low"), F.max(label).alias("_toxic"))
             .where("_low = _toxic").orderBy(F.xxhash64("_id"), "_id").limit(most))
    found = docs.select(docs[id_col].alias("_id"), text_or_empty(text).alias("_text")).join(
        F.broadcast(known), "_id")  # at most ``most`` rows
    rows = (found.select("_id", "_toxic", "_text").orderBy(F.xxhash64("_id"), "_id", "_text")
            .limit(most).toArrow())
    texts = rows.column("_text").cast(pa.binary()).to_pylist()
    return fit_texts(texts, [int(y) for y in rows.column("_toxic").to_pylist()])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score"
                  ) -> DataFrame:
    """The input with the score of each whole text; a null text counts as empty.

    An input column called ``name`` is replaced.
    """
    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts.cast(pa.binary())], pa.float64())
    return without(docs, [name]).select("*", score(text_or_empty(text)).alias(name))


def held_out(doc_id: str):
    """Whether a document's label is kept from fitting: one in five, by its identifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity, learned from labels that are not held out."""
    docs = read_corpus(spark, data_dir, "documents")
    labels = read_corpus(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~held_out("doc_id")))
    return with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
