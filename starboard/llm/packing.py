"""Packing documents into training sequences of a fixed token limit.

Documents are tokenized and closed with a separator; only those longer than a sequence are
cut. Pieces are packed by the sum of squares: with N(g) open sequences that have room for g
more tokens, a piece goes where the sum of all N(g) squared becomes smallest, which keeps
all amounts of room in stock. Pieces come longest first, and a new sequence is opened only
when no open one has room. Each task packs a random group of pieces of bounded number.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starboard.llm.tables import read_corpus, stored, text_or_empty

#: Tokens in a sequence, and the token that closes each document.
SEQUENCE_TOKENS, SEPARATOR = 2_048, 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces packed by one task.
GROUP_PIECES = 100_000
#: Words whose tokens a task remembers.
MOST_WORDS = 800_000
#: Words tokenized in one text.
LINE_WORDS = 1_000
#: Text bytes tokenized at a time.
TEXT_BYTES = 4 << 20
#: Where punctuation follows a letter or digit a new token begins, so the text may be split there.
WORD_END = r"([a-z0-9\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}])([!-/:-@\[-`{-~])"
#: Texts that must not be changed before they are tokenized: special tokens are case-sensitive,
#: and a combining mark may join a small letter where it would not join the capital.
AS_IT_IS = r"<\||[\x{300}-\x{36F}]"


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit numbers.

    The tokenizer drops white space and lower-cases, so the tokens of a text are those of
    its words in turn, and a word seen before needs no tokenizing.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.bar, = tokenizer.encode("|", add_special_tokens=False).ids

    def learn(self, words: list[bytes]) -> None:
        """Tokenize new words, many in one text with bars between them."""
        plain = [w for w in words if b"|" not in w]
        for some in [*(plain[at:at + LINE_WORDS] for at in range(0, len(plain), LINE_WORDS)),
                     *([w] for w in words if b"|" in w)]:
            line = b" | ".join(some).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, "<u4")
            bars = 4 * np.flatnonzero(ids == self.bar) if len(some) > 1 else np.array([], int)
            found = ids.tobytes()
            self.update(zip(some, map(found.__getitem__, map(
                slice, [0, *(bars + 4).tolist()], [*bars.tolist(), len(found)])), strict=True))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        if len(self) > MOST_WORDS:
            self.clear()
        whole = pa.array(texts, pa.string())
        simple = pc.replace_substring_regex(pc.ascii_lower(whole), WORD_END, r"\1 \2")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring_regex(whole, AS_IT_IS), whole, simple))
        words = split.flatten().dictionary_encode()
        different = words.dictionary.cast(pa.binary()).to_pylist()
        self.learn([w for w in different if w not in self])
        ids = pa.array([self[w] for w in different], pa.large_binary()).take(words.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy()))[split.offsets.to_numpy()]
        found = memoryview(ids.buffers()[2] or b"")
        for start, end in pairwise(ends.tolist()):
            yield bytes(found[start:end])


@lru_cache(maxsize=1)
def _word_tokens(tokenizer: str) -> WordTokens:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core
    return WordTokens(Tokenizer.from_str(tokenizer))


def _tokenizer(content: str, limit: int, with_ids: bool):
    """Pieces of each text: row, id, piece, start, length, ids_crc32 and, if asked, ids."""
    def pieces(row: int, doc_id: object, ids: bytes) -> Iterator[tuple]:
        for piece, at in enumerate(range(0, len(ids), 4 * limit)):
            part = ids[at:at + 4 * limit]
            yield row, doc_id, piece, at // 4, len(part) // 4, crc32(part), part

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(content)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            size = np.cumsum(pc.binary_length(texts).to_numpy(False)) // TEXT_BYTES
            for part in np.unique(size):
                rows = np.flatnonzero(size == part)
                some = batch.slice(rows[0], len(rows))
                encoded = words.encode(texts.slice(rows[0], len(rows)).to_pylist())
                found = [p for row, doc_id, ids in zip(some.column("row").to_pylist(),
                                                       some.column("id").to_pylist(), encoded, strict=True)
                         for p in pieces(row, doc_id, ids + end)]
                columns = list(zip(*found, strict=True))
                arrays = [pa.array(c, t) for c, t in zip(columns[:6], [
                    pa.int64(), some.schema.field("id").type, *[pa.int64()] * 4], strict=True)]
                names = ["row", "id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    arrays.append(pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(columns[4])).astype(np.int32),
                        pa.array(np.frombuffer(b"".join(columns[6]), "<i4"))))
                    names.append("token_ids")
                yield pa.RecordBatch.from_arrays(arrays, names)
    return tokenize


def pack_sizes(sizes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece (from 0) and its place there, by the sum of squares."""
    stock = np.zeros(limit + 1, np.int64)  # open sequences by room left
    room: list[list[int]] = [[] for _ in range(limit + 1)]
    sequence, offset, opened = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    never = np.iinfo(np.int64).max
    for at in np.argsort(-sizes, kind="stable"):
        size = int(sizes[at])
        # Moving one sequence from room g to g - size changes the sum by
        # 2 (N(g - size) - N(g) + 1); filling it up changes it by 1 - 2 N(g).
        have = stock[size:limit]
        change = 2 * (stock[:limit - size] - have + 1)
        change[:1] = 1 - 2 * have[:1]
        change[have == 0] = never
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < never:
            number = room[size + best].pop()
            stock[size + best] -= 1
            left = best
        else:
            number, left = opened, limit - size
            opened += 1
        sequence[at], offset[at] = number, limit - left - size
        if left:
            room[left].append(number)
            stock[left] += 1
    return sequence, offset


def _packer(limit: int):
    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("row", "ascending"), ("piece", "ascending")])  # reruns agree
        sequence, offset = pack_sizes(pieces["length"].to_numpy(), limit)
        return pa.table({"row": pieces["row"], "piece": pieces["piece"],
                         "sequence_id": (key[0].as_py() << 32) + sequence, "offset": offset})
    return pack


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = SEQUENCE_TOKENS,
                   text: str = "text", id_col: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document and where it lies.

    Columns: the identifier, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (place in the sequence) and,
    with ``with_ids``, ``token_ids``. ``tokenizer_dir`` holds the tokenizer's file and
    defaults to the variable TOKENIZER_DIR. A null text is an empty document, one separator
    long. Rows may repeat; other columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        content = file.read()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"),
                       text_or_empty(text).alias("text"))
    schema = f"row long, id {rows.schema['id'].dataType.simpleString()}, piece long, start long, " \
             "length long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    pieces = stored(rows.mapInArrow(_tokenizer(content, limit, with_ids), schema), "pieces")
    groups = max(ceil(pieces.count() / GROUP_PIECES), 1)
    group = F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group")
    packed = pieces.select(group, "row", "piece", "length").groupBy("group").applyInArrow(
        _packer(limit), "row long, piece long, sequence_id long, offset long")
    return pieces.join(packed, ["row", "piece"]).select(
        F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        "sequence_id", "offset", *["token_ids"] * with_ids)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in sequences of 2,048 tokens."""
    return pack_documents(read_corpus(spark, data_dir, "documents"))
