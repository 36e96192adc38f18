"""Packed sequences against the tokenizers library and against the least number of sequences.

All texts are made up for the tests.
"""

import os
import random
import zlib
from collections import defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import packing
from shelfcast.llm.bpe import tokenizer_definition
from shelfcast.llm.word_ids import WordIds

WORDS = "the of House river, stone. it's über Ärger 12 x-y (lamp) <|endoftext|> Σας".split()


def text_of(seed, n):
    pick = random.Random(seed)
    return pick.choice(["", " "]) + " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ing", "\n"]) for _ in range(n))


def test_word_ids_equal_the_library():
    encoder = WordIds(tokenizer_definition())
    pick = random.Random(3)
    texts = [text_of(n, n) for n in range(60)] + [None, "", " ", "a\x85b \x1c", "İı <|startoftext|>x", "é é"]
    texts += ["".join(chr(pick.choice([pick.randrange(33, 384), pick.randrange(1, 0x3000)])) for _ in range(12)) for _ in range(900)]
    ids, ends = encoder.encode(pa.array(texts))
    found = np.split(ids, ends[:-1])
    assert [f.tolist() for f in found] == [encoder.library.encode(t or "", add_special_tokens=False).ids for t in texts]


def least_by_brute_force(lengths, capacity):
    """The fewest sequences over every order of filling one sequence after another."""
    best = len(lengths)
    for order in set(permutations(lengths)):
        count, room = 0, 0
        for n in order:
            if n > room:
                count, room = count + 1, capacity
            room -= n
        best = min(best, count)
    return best


def test_search_reaches_the_least_number_of_sequences():
    pick = random.Random(4)
    improved = 0
    for _ in range(60):
        lengths = np.array([pick.randrange(2, 12) for _ in range(7)])
        first = packing.best_fit(lengths, 16)
        final = packing.pack(lengths, 16)
        assert np.bincount(final, lengths).max() <= 16
        assert len(set(final)) <= len(set(first))
        assert len(set(final)) == least_by_brute_force(lengths.tolist(), 16)
    # With more pieces, exchanges save sequences that best fit alone would need.
    for _ in range(300):
        lengths = np.array([pick.randrange(3, 60) for _ in range(40)])
        first, final = packing.best_fit(lengths, 100), packing.pack(lengths, 100)
        improved += len(set(final)) < len(set(first))
        assert np.bincount(final, lengths).max() <= 100
    assert improved


def check_packed(rows, capacity):
    """Sequences are gapless from 0 and never too long; returns their number."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


@pytest.mark.parametrize("shard", [2, 2048])
def test_documents_are_packed_whole(spark, shard):
    texts = [text_of(n, n % 70) for n in range(300)] + [None, "", text_of(1, 900)]
    rows = [(n, t, 5) for n, t in enumerate(texts)] + [(7, texts[7], 5), (None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece int").repartition(3)
    packed = packing.pack_pieces(packing.cut_documents(docs, tokenizer_definition(), 128, 1, keep_ids=True), 128, shard).cache()
    found = packed.collect()
    library = WordIds(tokenizer_definition()).library
    expected = []
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start : start + 128]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), part))
    plain = [(r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.ids) for r in found]
    assert sorted(plain, key=str) == sorted(expected, key=str)
    tokens = sum(r.length for r in found)
    assert check_packed(found, 128) <= -(-tokens // 128) + (1 if shard > 2 else 12)
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(packed).collect()}
    assert all(sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids for r in found)


def test_empty_table_and_parameters(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert packing.packed_documents(spark, scratch, tokenizers=os.environ["TOKENIZER_DIR"]).collect() == []
