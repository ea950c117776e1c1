"""Grouping spelling variants of the words of a corpus.

Words are counted with built-in functions. To find the words one edit away from each other
without comparing all pairs, every word is put into a block by its letter counts: letters
fall into a few classes, and one edit moves at most one letter from one class to another or
adds one. A word is therefore compared only with the blocks it could reach by one edit, of
its own length or one letter longer. A comparison multiplies two matrices of letter counts;
the product gives all squared distances, and only pairs at a distance of at most two are
compared letter by letter. Large blocks are cut into tiles, so no task holds more than
``TILE`` words at once beside the batch it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored

#: Classes that letters are put into to make blocks.
CLASSES = 5
#: Words of a block that one comparison holds.
TILE = 2048
#: Length of the vectors of letter counts; letters are folded into it by their code point.
FOLD = 64
#: What a row of a tile is: one of its own words, any word of its block, or one of another block.
OWN, NEIGHBOUR, VISITOR = range(3)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def corpus_words(docs: DataFrame, one_in: int = 0, letters: str = "A-Za-zÀ-ÿ",
                 shortest: int = 6) -> DataFrame:
    """Each run of ``letters`` with A-Z lower-cased as (word, n), ``n`` its occurrences.

    With ``one_in``, runs whose checksum with their ``doc_id`` it divides lose one letter, as
    a typing error would. Words shorter than ``shortest`` are left out. Documents without a
    text have no words; without documents the result is empty.
    """
    runs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(
        F.regexp_extract_all("text", F.lit(f"[{letters}]{{{shortest},}}"), F.lit(0))).alias("run"))
    run = F.col("run")
    # lower() is far quicker than translate(), and does the same to a run of ASCII letters.
    plain = F.octet_length(run) == F.length(run)
    words = runs.select("id", F.when(plain, F.lower(run)).otherwise(F.translate(run, UPPER, LOWER)).alias("word"))
    if one_in:
        words = words.select("word", F.crc32(F.concat_ws(":", "id", "word")).alias("sum"))
        at, word = (F.col("sum") % F.length("word")).cast("int"), F.col("word")
        cut = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
        words = words.select(F.when(F.col("sum") % one_in == 0, cut).otherwise(word).alias("word"))
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _block(more: int | None = None, less: int | None = None) -> Column:
    """Name of a word's block after one letter of class ``more`` is added and one of class
    ``less`` taken away."""
    return F.concat_ws(",", *[(F.col("counts")[i] + int(i == more) - int(i == less)).cast("string")
                              for i in range(CLASSES)])


def _matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of one length, and their letter counts."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    places = np.arange(len(words))[:, None] * FOLD + codes % FOLD
    return codes, np.bincount(places.ravel(), minlength=len(words) * FOLD).reshape(-1, FOLD).astype(np.float32)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``a`` becomes that of ``b``, as long or one longer, by one edit."""
    same = a == b[:, :a.shape[1]]
    if a.shape[1] == b.shape[1]:
        return (~same).sum(axis=1) == 1
    # Some beginning agrees in place, and all the rest agrees one place later.
    begins = np.cumprod(same, axis=1).sum(axis=1)
    ends = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return begins + ends >= a.shape[1]


def _near(held: tuple, words: list[str], n: np.ndarray, both: bool) -> Iterator[pa.RecordBatch]:
    """Near pairs between the words held and others: (held, other), with ``both`` also (other, held)."""
    held_words, held_n, held_codes, held_counts = held
    held_norms = (held_counts ** 2).sum(axis=1)[:, None]
    # Others of one block have one length, but a tile has visitors from several blocks.
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        some = np.flatnonzero(lengths == length)
        codes, counts = _matrix([words[i] for i in some])
        apart = held_norms + (counts ** 2).sum(axis=1) - 2 * held_counts @ counts.T
        i, j = np.nonzero(apart <= 2)
        fits = _one_edit(codes[j], held_codes[i])
        i, j = i[fits], some[j[fits]]
        mine, other = held_words[i], np.array(words, object)[j]
        if both:
            i, j = np.concatenate([n[j], held_n[i]]), None
            mine, other = np.concatenate([mine, other]), np.concatenate([other, mine])
        else:
            i = n[j]
        yield pa.record_batch([pa.array(mine, pa.string()), pa.array(other, pa.string()), pa.array(i)],
                              schema=PAIRS)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs from rows (tile, part, word, n) sorted by tile and part (see ``near_words``)."""
    tile, held, own = None, None, ([], [])
    for batch in batches:
        tiles, parts = batch.column("tile").to_numpy(False), batch.column("part").to_numpy()
        words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
        cuts = np.flatnonzero((tiles[1:] != tiles[:-1]) | (parts[1:] != parts[:-1])) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(words)]):
            if start == stop:
                continue
            if tiles[start] != tile:
                tile, held, own = tiles[start], None, ([], [])
            if parts[start] == OWN:
                own[0].extend(words[start:stop])
                own[1].extend(n[start:stop])
                continue
            if own[0]:
                held = held or (np.array(own[0], object), np.array(own[1]), *_matrix(own[0]))
                for at in range(start, stop, TILE):
                    end = min(at + TILE, stop)
                    yield from _near(held, words[at:end], n[at:end], parts[start] == VISITOR)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) one inserted, deleted or replaced code
    point apart, as (word, near, near_n) in both directions."""
    classes = F.transform(F.split("word", ""), lambda c: F.ascii(c) % CLASSES)
    counts = F.transform(F.sequence(F.lit(0), F.lit(CLASSES - 1)), lambda i: F.size(
        F.filter("classes", lambda c: c == i)))
    placed = words.select("word", "n", classes.alias("classes")).select("word", "n", counts.alias("counts"))
    homes = placed.select("word", "n", _block().alias("block"))
    # Of two blocks that an edit leads between, one is visited by the other's words.
    reached = [_block(a) for a in range(CLASSES)] + [_block(a, b) for a in range(CLASSES) for b in range(a)]
    visitors = placed.select("word", "n", F.explode(F.array(*reached)).alias("block"))
    tiles = homes.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    one = F.array(F.pmod(F.xxhash64("word"), F.col("tiles")).cast("int"))
    every = F.sequence(F.lit(0), F.col("tiles") - 1)

    def dealt(rows: DataFrame, part: int, to: Column) -> DataFrame:
        return rows.join(tiles, "block").select("block", "word", "n", F.explode(to).alias("tile")).select(
            F.concat_ws(":", "block", "tile").alias("tile"), F.lit(part).alias("part"), "word", "n")

    rows = dealt(homes, OWN, one).unionByName(dealt(homes, NEIGHBOUR, every)).unionByName(
        dealt(visitors, VISITOR, every))
    return rows.repartition("tile").sortWithinPartitions("tile", "part").mapInArrow(
        _compare, "word string, near string, near_n long")


def variant_forms(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with the commoner word that it is probably a variant of.

    ``words`` has each word once with its count ``n``. ``form`` is the near word with the
    largest count (ties: the smallest in code-point order) if that is at least ``ratio`` (over
    1) times the word's own, else null; ``root`` is the last word that forms lead to, or the
    word itself. ``n_near`` counts the near words. An empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    best = F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    form_n = -F.col("best.col1")
    joined = words.join(near, "word", "left").withColumn("fits", form_n >= ratio * F.col("n"))
    forms = stored(joined.select(
        "word", F.when(F.col("fits"), F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("fits"), form_n).alias("form_n")), "forms")
    # Counts grow along a chain of forms, so it ends; each step doubles how far the roots reach.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    moved = 1
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").limit(1).count()
        roots = roots.drop("moved")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variants among the words of all documents that occur at least five times, after one in
    199 running words lost a letter."""
    words = corpus_words(read_corpus(spark, data_dir, "documents"), one_in=199)
    return variant_forms(words.where("n >= 5"))
