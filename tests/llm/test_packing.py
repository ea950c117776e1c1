"""Packed pieces against the tokenizer, and the sequences they form."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from starboard.llm.packing import TOKENIZER_FILE, WordTokens, pack_documents, pack_sizes


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def test_words_give_the_tokens_of_the_text(tokenizer):
    odd = ["It's A.B., a..., don't ... É́ é. ́x <|endoftext|> <|ENDOFTEXT|>. <|startoftext|>, ΑΣ Σ. İ x y z",
           "", " \t\n\x0b\x0c\r ", "a,,b 1,000. 3.14, ㎏ ﬁ. \x1c\x85 .,. , . x.'s, 'll. \U0001F600. A1. é. É,"]
    rnd = random.Random(1)
    odd += ["".join(rnd.choices("aB1é.,'<|> \ń Σs", k=60)) for _ in range(500)]
    words = WordTokens(tokenizer)
    got = [np.frombuffer(x, "<u4").tolist() for x in words.encode([t.encode() for t in odd])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_marks_that_join_only_small_letters(tokenizer):
    odd = ["H\u0331a b", "T\u0308, t\u0308!", "plain, words"]
    got = [np.frombuffer(x, "<u4").tolist() for x in WordTokens(tokenizer).encode([t.encode() for t in odd])]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in odd]


def test_a_word_is_tokenized_once_whatever_follows_it(tokenizer):
    words = WordTokens(tokenizer)
    list(words.encode([b"Word word, WORD!! word*** (word)", "Été été. été...".encode()]))
    assert {w.decode() for w in words} == {"word", ",", "!!", "***", "(word", ")", "été", "Été", ".", "..."}


def test_pieces_and_sequences(corpus, tokenizer):
    rows = pack_documents(corpus, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert r.length == len(r.token_ids) and r.ids_crc32 == crc32(np.array(r.token_ids, "<u4").tobytes())
    for doc in corpus.collect():
        found = sorted(pieces[doc.doc_id], key=lambda r: r.piece)
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        assert [i for r in found for i in r.token_ids] == ids
        assert [(r.piece, r.start) for r in found] == list(enumerate(range(0, len(ids), 2048)))
        assert all(r.length == 2048 for r in found[:-1])
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_sum_of_squares_chooses_the_smallest_sum():
    """Every step against all choices tried in full."""
    rnd = random.Random(2)
    sizes = np.array([rnd.randrange(1, 41) for _ in range(400)])
    sequence, offset = pack_sizes(sizes, 40)
    left: dict[int, int] = {}

    def total(bins):
        count = defaultdict(int)
        for gap in bins.values():
            count[gap] += gap > 0
        return sum(n * n for n in count.values())
    for at in np.argsort(-sizes, kind="stable"):
        size, into = int(sizes[at]), int(sequence[at])
        choices = {b: total({**left, b: gap - size}) for b, gap in left.items() if gap >= size}
        assert offset[at] == 40 - left.get(into, 40)
        left_after = {**left, into: left.get(into, 40) - size}
        assert total(left_after) == min(choices.values()) if choices else into not in left
        left = left_after


def test_odd_rows(odd_corpus, empty_corpus):
    rows = pack_documents(odd_corpus).collect()
    assert len(rows) == 7 and sorted(r.length for r in rows)[:2] == [1, 1]
    assert pack_documents(empty_corpus).count() == 0
