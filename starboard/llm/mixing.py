"""Mixing sources to target weights.

The words of each source are a stream of its documents in pseudorandom order, cut into
blocks of fixed length. A source's target says how many block slots it fills: whole passes
over all its blocks, then a part of one more pass. Every slot is dealt to an output shard
independently, so the number of blocks that a shard gets of each source is a multinomial
draw. A pseudorandom permutation of the source's block indexes says which block a slot
holds, and slots and blocks are joined by that index.

Only DataFrame functions run here. Sources are one row each wherever they are ordered or
broadcast; documents and blocks are never gathered by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored, text_or_empty

#: Words in a block.
BLOCK_WORDS = 2_048
#: A source fills at most so many times its own size.
MOST_PASSES = 3
#: Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5, 2, 1)
#: Parts into which each source is dealt to find where its documents start.
STREAM_PARTS = 4_096
#: Rounds of the index permutation.
ROUNDS = 24
#: Slots made from one row.
SLOT_CHUNK = 65_536
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_PASSES) -> DataFrame:
    """For each ``source``: ``sid`` (from 0), ``source_size`` and ``target`` in words.

    The targets share the sum of all sizes by weight, and stop at ``most`` times the
    source's size; the excess goes to the others by weight until none is above. ``sizes``
    has the columns source and size, any number of rows for each source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    per = per.withColumn("sid", F.row_number().over(
        Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weight = F.element_at(F.lit(list(weights)), (F.col("sid") % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    # In the order of cap for each unit of weight, the sources that reach their cap come
    # first. The level (words for each unit of weight) rises until the last of these.
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "sid")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0))
    rest = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    per = per.withColumn("level", left / rest)
    level = F.max("level").over(Window.partitionBy())
    return per.select("source", "sid", "source_size",
                      F.least(F.col("cap").cast("double"), F.col("weight") * level).alias("target"))


def permuted(index: Column, size: Column, key: Column, rounds: int = ROUNDS) -> Column:
    """The place of ``index`` in a pseudorandom order of 0 .. ``size`` - 1, chosen by ``key``.

    A swap-or-not shuffle: each round pairs the indexes and swaps a pair or leaves it, by
    a hash of the pair, so the result is a permutation for every size.
    """
    def swap(at: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - at, size)
        return F.when(F.xxhash64(key, turn, F.greatest(at, other)) % 2 == 0, at).otherwise(other)
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap)


def _pieces(rows: DataFrame) -> DataFrame:
    """The part of every document in each block of its source: row, sid, block, first (its
    place in the block), start and words (in the document)."""
    digest = F.xxhash64("id", "size")
    dealt = rows.where("size > 0").withColumn("digest", digest).withColumn(
        "part", F.pmod("digest", F.lit(STREAM_PARTS)))
    before = Window.partitionBy("sid").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("sid", "part").agg(F.sum("size").alias("words")).select(
        "sid", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("sid", "part").orderBy("digest", "id", "size", "row")
    placed = dealt.withColumn("upto", F.sum("size").over(
        inside.rowsBetween(Window.unboundedPreceding, 0))).join(parts, ["sid", "part"])
    begin = F.col("offset") + F.col("upto") - F.col("size")
    placed = placed.select("row", "sid", "size", begin.alias("begin"))
    blocks = F.sequence(F.expr(f"begin div {BLOCK_WORDS}"), F.expr(f"(begin + size - 1) div {BLOCK_WORDS}"))
    cut = placed.select("*", F.explode(blocks).alias("block"))
    start = F.greatest(F.lit(0), F.col("block") * BLOCK_WORDS - F.col("begin"))
    end = F.least(F.col("size"), (F.col("block") + 1) * BLOCK_WORDS - F.col("begin"))
    return cut.select("row", "sid", "block",
                      (F.col("begin") + start - F.col("block") * BLOCK_WORDS).alias("first"),
                      start.alias("start"), (end - start).alias("words"))


def _slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """The block slots that the sources fill: sid, turn (pass), shard, block, room (words)."""
    plan = (sources.where("target > 0")
            .withColumn("words", F.round("target").cast("long"))
            .withColumn("full", F.expr(f"source_size div {BLOCK_WORDS}"))
            .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
            .withColumn("passes", F.expr("words div source_size"))
            .withColumn("over", F.col("words") % F.col("source_size"))
            .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("over") / BLOCK_WORDS)))
    chunks = plan.where("slots > 0").select("*", F.explode(F.sequence(
        F.lit(0).cast("long"), F.expr(f"(slots - 1) div {SLOT_CHUNK}"))).alias("chunk")) \
        .repartition("sid", "chunk")
    slots = chunks.select("*", F.explode(F.sequence(
        F.col("chunk") * SLOT_CHUNK,
        F.least(F.col("slots"), (F.col("chunk") + 1) * SLOT_CHUNK) - 1)).alias("slot"))
    slots = slots.withColumn("turn", F.expr("slot div blocks")).withColumn(
        "place", F.col("slot") % F.col("blocks"))
    # The short last block of a source closes each pass, so a pass that is cut off has
    # whole blocks up to its last slot, which takes the words that are left.
    block = F.when(F.col("place") < F.col("full"),
                   permuted(F.col("place"), F.greatest("full", F.lit(1)),
                            F.xxhash64(F.lit(seed), "sid", "turn"))).otherwise(F.col("full"))
    room = F.when(F.col("turn") < F.col("passes"), F.lit(BLOCK_WORDS)).otherwise(
        F.least(F.lit(BLOCK_WORDS), F.col("over") - F.col("place") * BLOCK_WORDS))
    shard = F.pmod(F.xxhash64(F.lit(seed), "sid", "slot"), F.lit(shards)).cast("int")
    return slots.select("sid", "turn", shard.alias("shard"), block.alias("block"), room.alias("room"))


def mix(docs: DataFrame, size: Column, id_col: str = "doc_id", source: str = "source",
        shards: int = 16, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Numbered input rows, and the parts of them that the mix takes.

    Rows: doc (the input row), row, id, size, source_size, target. Parts: row, turn (pass
    over the source), shard, start and words: a range of words of the document.
    """
    rows = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                              F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"),
                              docs[source].alias("source"), size.alias("size")), "mix-rows")
    sources = stored(source_targets(rows.select("source", "size")), "mix-sources")
    rows = rows.join(sources.withColumnRenamed("source", "_source"),
                     F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    taken = F.least(F.col("words"), F.col("room") - F.col("first"))
    parts = _pieces(rows).join(_slots(sources, shards, seed), ["sid", "block"]).select(
        "row", "turn", "shard", "start", taken.alias("words")).where("words > 0")
    return rows, parts


def count_words(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def mix_documents(docs: DataFrame, text: str = "text", id_col: str = "doc_id",
                  source: str = "source", shard: str | None = None) -> DataFrame:
    """The mix as documents: for each pass, one row for each unbroken run of words taken.

    ``text`` holds the words taken, with the white space between them, whole documents
    unchanged; ``n_chars`` is counted anew if there is such a column. Documents without
    words hold nothing to take and are left out. Rows are laid out by shard, in pseudorandom
    order within each; a run lies whole in the shard of the block where it begins. Columns
    are those of the input, and the shard if ``shard`` names a column for it.
    """
    rows, parts = mix(docs, count_words(text), id_col, source)
    before = Window.partitionBy("row", "turn").orderBy("start")
    follows = F.col("start") == F.lag(F.col("start") + F.col("words")).over(before)
    runs = parts.withColumn("begins", F.when(follows, 0).otherwise(1)) \
        .withColumn("run", F.sum("begins").over(before)) \
        .groupBy("row", "turn", "run").agg(F.min("start").alias("start"), F.sum("words").alias("words"),
                                          F.min_by("shard", "start").alias("shard"))
    spans = runs.groupBy("row", "turn").agg(
        F.sum("words").alias("taken"), F.collect_list(F.struct("start", "words", "shard")).alias("spans"))
    found = rows.select("doc", "row", "size").join(spans, "row")
    # Each word with the white space after it.
    words = F.split(F.regexp_replace(F.col("doc")[text], r"^[\x20\x09-\x0D]+", ""),
                    r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    partial = F.col("taken") < F.col("size")  # else there is one run
    runs = F.transform("spans", lambda s: F.struct(s["shard"].alias("shard"), F.when(partial, F.array_join(
        F.slice("_words", (s["start"] + 1).cast("int"), s["words"].cast("int")), ""))
        .otherwise(F.col("doc")[text]).alias("text")))
    found = found.withColumn("_words", F.when(partial, words))
    found = found.select("doc", F.xxhash64("row", "turn").alias("at"), F.explode(runs).alias("run"))
    found = found.select("doc", "at", "run.shard", F.col("run.text").alias("_text"))
    found = found.repartitionByRange("shard", "at").sortWithinPartitions("shard", "at")
    fresh = {text: F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return found.select(*[fresh.get(c, F.col("doc")[c]).alias(c) for c in docs.columns],
                        *([F.col("shard").alias(shard)] if shard else []))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's size and target, and the words that the mix takes:
    in all, and for each shard that gets some."""
    docs = read_corpus(spark, data_dir, "documents")
    rows, parts = mix(docs.select("doc_id", "source", count_words("text").alias("size")), F.col("size"))
    taken = parts.groupBy("row", "shard").agg(F.sum("words").alias("words")).groupBy("row").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "words"))).alias("shards"))
    return rows.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("shards", F.array().cast(taken.schema["shards"].dataType)).alias("shards"))
