"""Byte-pair encoding and decoding of whole texts.

The distinct words of a few megabytes of text are encoded together.  A pair
occurrence index maps each mergeable pair to all its positions in those words; the
lowest active rank is merged at all its positions at once, and only the lists of the
neighbouring pairs change.  The ids of whole texts are then gathered as arrays.

Defined results: a null or empty text has no ids and decodes to an empty text;
special tokens written in a text become their ids; repeated rows are encoded
alike; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import read_table
from shelfcast.llm.word_ids import PLAIN, byte_characters

BYTES = 1 << 23  # of text whose words are encoded together, about
SPECIAL = 1000  # characters from here on stand for special tokens, those before for bytes


class PairMerges:
    """The merges of a vocabulary: left, right and merged symbol of each rank, all below ``end``."""

    def __init__(self, pairs: list[tuple[int, int, int]], end: int) -> None:
        self.pairs, self.end = pairs, end  # the end stands behind every word
        keys = np.array([left * (end + 1) + right for left, right, _ in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = np.append(keys[self.ranks], -1)

    def merge(self, words: np.ndarray) -> np.ndarray:
        """The symbols of words after all merges; an end stands behind each word."""
        symbols = words.astype(np.int32)
        after, before = np.arange(1, len(symbols) + 1, dtype=np.int32), np.arange(-1, len(symbols) - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}  # the index: positions of each mergeable pair, by its rank
        active: list[int] = []

        def add(at: np.ndarray) -> None:
            pairs = symbols[at] * np.int64(self.end + 1) + symbols[after[at]]
            found = np.searchsorted(self.keys[:-1], pairs)
            known = self.keys[found] == pairs
            at, ranks = at[known], self.ranks[found[known]]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(at)]
            for low, high in zip(edges, edges[1:]):
                if high > low:
                    rank = int(ranks[low])
                    if rank not in places:
                        places[rank] = []
                        heapq.heappush(active, rank)
                    places[rank].append(at[low:high])

        add(np.arange(len(symbols) - 1, dtype=np.int32))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.pairs[rank]
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.diff(at, prepend=-1) > 0]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]  # earlier merges may have taken one of the two
            if left == right:  # of pairs that overlap in a row, every second one stays
                number = np.arange(len(at))
                first = np.append(True, after[at[:-1]] != at[1:])[: len(at)]
                at = at[(number - np.maximum.accumulate(np.where(first, number, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = merged, -1
            after[at] = after[gone]
            before[after[at]] = at
            add(np.concatenate([at, before[at][before[at] >= 0]]))
        return symbols[symbols >= 0]


def gathered(flat: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` lists of those laid end to end in ``flat``, laid end to end again, with their starts and the last end."""
    lengths = starts[chosen + 1] - starts[chosen]
    new = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return flat[np.repeat(starts[chosen] - new[:-1], lengths) + np.arange(new[-1], dtype=np.int32)], new


@functools.lru_cache(maxsize=2)
def token_texts(definition: str) -> pa.Array:
    """The text of every token of a tokenizer file, by its id."""
    parts = json.loads(definition)
    tokens = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.large_string())


def decoded(lists: pa.Array, tokens: pa.Array) -> pa.Array:
    """Tokens joined by spaces: a vocabulary without a decoder keeps its word ends visible."""
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    texts = pa.LargeListArray.from_arrays(pa.array(offsets), tokens.take(lists.flatten()))
    return pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())


class WordEncoder:
    """Encodes and decodes as the tokenizer's own library does, for vocabularies that drop white space."""

    def __init__(self, definition: str) -> None:
        import regex
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        vocab, suffix = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = token_texts(definition)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"])
        self.merges = PairMerges([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], len(self.tokens))
        self.library = Tokenizer.from_str(definition)
        # Pieces are written with one character for each byte, special tokens as a character of their own.
        self.characters = byte_characters()
        self.special = {t: chr(SPECIAL + n) for n, t in enumerate(special)}
        self.symbols = np.full((2, SPECIAL + len(special)), self.merges.end)  # of a character inside a piece, and at its end
        for c in map(chr, self.characters.values()):
            self.symbols[:, ord(c)] = vocab[c], vocab[c + suffix]
        self.symbols[:, SPECIAL:] = list(special.values())
        any_special = "|".join(map(regex.escape, special))
        self.parts = regex.compile(f"({any_special})").split if special else lambda word: [word]
        self.plain = regex.compile(f"(?!.*(?:{any_special})){PLAIN}" if special else PLAIN).fullmatch
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n").findall

    def split(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """The pieces of all words, a line feed behind those of each word, and the number of each word in this order."""
        plain = np.array([self.plain(w) is not None for w in words], bool)
        found = self.pieces("".join([w + "\n" for w, p in zip(words, plain) if p]).lower())
        out = [p if p.isascii() else p.encode().decode("latin-1").translate(self.characters) for p in found]
        for at in np.flatnonzero(~plain):  # the library normalises and splits these
            for part in self.parts(words[at]):
                if part in self.special:
                    out.append(self.special[part])
                elif part:
                    out += [s for s, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))]
            out.append("\n")
        return out, np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words laid end to end, the starts with the last end, and the number of each word among them."""
        pieces, number = self.split(words)
        found = pa.array(["\n", *pieces], pa.string()).dictionary_encode()  # the line feed is piece 0
        codes = np.frombuffer("\n".join([*found.dictionary.to_pylist()[1:], ""]).encode("utf-16-le"), np.uint16)
        last = np.append(codes[1:] == ord("\n"), False)
        merged = self.merges.merge(self.symbols[last.astype(np.int8), codes])
        ends = np.flatnonzero(merged == self.merges.end)
        starts = np.concatenate([[0, 0], ends - np.arange(len(ends))]).astype(np.int32)  # the line feed has no ids
        order = found.indices.to_numpy()
        flat, at = gathered(merged[merged != self.merges.end], starts, order)
        return flat, at[np.flatnonzero(order == 0)], number

    def encode(self, texts: pa.Array | list[str | None]) -> pa.Array:
        """One list of ids per text."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        flat, starts, number = self.encode_words(words.dictionary.to_pylist())
        ids, at = gathered(flat, starts, number[words.indices.to_numpy()])
        offsets = split.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(at[offsets - offsets[0]]), pa.array(ids))

    def decode_all(self, lists: pa.Array) -> pa.Array:
        return decoded(lists, self.tokens)

    def decode(self, ids: list[int]) -> str:
        return self.decode_all(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer file's text, one per worker process."""
    return WordEncoder(definition)


def stretches(sizes: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Where to cut rows of these ``sizes`` (null: 0) so that each stretch holds about ``most``, and its length."""
    until = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = [0, *np.flatnonzero(np.diff(until // most)) + 1, len(until)]
    return ((low, high - low) for low, high in zip(edges, edges[1:]) if high > low)


def encode_column(text: Column, definition: str) -> Column:
    """The ids of each text, as an array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [encoder(definition).encode(texts.slice(*s)) for s in stretches(pc.binary_length(texts), BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encode(text)


def decode_column(ids: Column, definition: str) -> Column:
    """The text that an array of ids stands for; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        parts = [decoded(lists.slice(*s), token_texts(definition)) for s in stretches(pc.list_value_length(lists), BYTES // 8)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    # Spark would encode once more for a column that decodes the encoder's output directly.
    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def tokenizer_definition(tokenizers: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file in the folder ``tokenizers``, or in ``TOKENIZER_DIR``."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of each text in the column ``ids``, in place of a column that had that name."""
    return docs.withColumn(ids, encode_column(F.col(f"`{text}`"), definition))


def document_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of both forms."""
    definition = tokenizer_definition(tokenizers)
    docs = encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), definition)
    return docs.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("token_ids"), definition), 256).alias("decoded_sha256"),
    )
