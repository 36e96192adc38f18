"""Token counts by finite-state transduction.

A byte-pair vocabulary is compiled into a deterministic transducer: reading one
character moves it to the next state and emits by how much the token count of
the text read so far changes.  States are built when first reached and shared
by every text a worker reads.

What makes this finite: the last token of any prefix of a text is unique, and
whether a token can follow another depends on those two alone.  So a state only
holds the places where a token could still begin, with the last token before
each and the count there.

A text is cut into chunks.  A chunk's map says what it does to any state it is
entered in: a head up to the first word boundary, where every state becomes the
start state, then a count and a state to leave in.  Maps compose associatively,
so long texts are counted chunk by chunk and their maps joined pairwise in a
tree, and the words between two boundaries are counted once and remembered.

Defined results: a null or empty text has 0 tokens; characters outside the
vocabulary count one token per UTF-8 byte; strings that look like control
tokens are ordinary text; repeated rows are counted alike; an empty table gives
an empty result; other columns pass through.
"""

from __future__ import annotations

import functools
import os
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import read_table

SPACE = "▁"  # stands for a space in the vocabulary
CHUNK = 1 << 16  # characters
REMEMBERED = 200_000  # words, and states, that a worker keeps before it starts afresh
LONGEST = 64  # characters of a word worth remembering

# What a state stands for: (text since a place where a token could begin, last token before it,
# count there minus the count here), for every such place.  States are numbered as they are met.
Meaning = tuple[tuple[str, str | None, int], ...]
START = 0


class ChunkMap(NamedTuple):
    """``head`` runs in the entry state; then ``emitted`` tokens follow and ``exit`` is reached."""

    head: str
    emitted: int = 0
    exit: int | None = None  # None: no boundary in the chunk, all of it is head


class Transducer:
    """Counts the tokens of texts under scored pieces, as byte-pair merging by score gives them."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.prefixes = {piece[:i] for piece in scores for i in range(1, len(piece))}
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, int] = {}
        self.forget()
        # Characters in no longer piece end a word wherever they stand.
        joined = {c for piece in scores if len(piece) > 1 for c in piece}
        if any(SPACE in piece.lstrip(SPACE) for piece in scores):
            raise ValueError("pieces that run across a space have no word boundaries")
        self.cut = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if "\n" not in joined else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    def forget(self) -> None:
        """Drop every state but the start."""
        self.numbers: dict[Meaning, int] = {(("", None, 0),): START}
        self.meanings: list[Meaning] = list(self.numbers)
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.follows.clear()

    def merged(self, text: str) -> list[str]:
        """``text`` merged pair by pair, best score first, leftmost on ties."""
        parts = list(text)
        while True:
            best = max(
                ((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def can_follow(self, last: str | None, piece: str) -> bool:
        key = (last or "", piece)
        if key not in self.follows:
            self.follows[key] = self.merged(key[0] + piece) == ([last, piece] if last else [piece])
        return self.follows[key]

    def move(self, state: int, char: str) -> tuple[int, int]:
        """Compile one transition: the next state and the change of the token count."""
        if char not in self.scores:
            found = START, len(char.encode("utf-8", "surrogatepass"))
        else:
            begun = [(text + char, last, count) for text, last, count in self.meanings[state]]
            token, emitted = next(
                (text, count + 1) for text, last, count in begun if text in self.scores and self.can_follow(last, text)
            )
            still = tuple((text, last, count - emitted) for text, last, count in begun if text in self.prefixes)
            meaning = (*still, ("", token, 0))
            if meaning not in self.numbers:
                self.numbers[meaning] = len(self.meanings)
                self.meanings.append(meaning)
            found = self.numbers[meaning], emitted
        self.moves[state, char] = found
        return found

    def run(self, state: int, text: str) -> tuple[int, int]:
        total = 0
        for char in text:
            state, emitted = self.moves.get((state, char)) or self.move(state, char)
            total += emitted
        return state, total

    def word(self, word: str) -> int:
        """Tokens of a word that begins and ends at boundaries."""
        if word in self.words:
            return self.words[word]
        count = self.run(START, word)[1]
        if len(word) <= LONGEST:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = count
        return count

    def chunk_map(self, chunk: str) -> ChunkMap:
        words = self.cut.findall(chunk)
        if len(words) < 2:
            return ChunkMap(chunk)
        exit_, emitted = self.run(START, words[-1])
        return ChunkMap(words[0], sum(map(self.word, words[1:-1])) + emitted, exit_)

    def compose(self, first: ChunkMap, then: ChunkMap) -> ChunkMap:
        if first.exit is None:
            return ChunkMap(first.head + then.head, then.emitted, then.exit)
        state, emitted = self.run(first.exit, then.head)
        return ChunkMap(first.head, first.emitted + emitted + then.emitted, state if then.exit is None else then.exit)

    def count(self, text: str | None, chunk: int = CHUNK) -> int:
        if not text:
            return 0
        if len(self.meanings) > REMEMBERED:
            self.forget()
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= chunk:
            return sum(map(self.word, self.cut.findall(text)))
        maps = [ChunkMap("", 0, START), *(self.chunk_map(text[i : i + chunk]) for i in range(0, len(text), chunk))]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0].emitted


@functools.lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a sentencepiece byte-pair model, one per worker process."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    usual = (i for i in range(pieces.vocab_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i)))
    return Transducer({pieces.id_to_piece(i): pieces.get_score(i) for i in usual})


def token_count(text: Column, model_path: str) -> Column:
    """Tokens of each text under the sentencepiece byte-pair model at ``model_path``."""
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        transducer = compiled(model)
        return pa.array([transducer.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = token_count(F.col("text"), os.path.join(folder, "piece_bpe_32k.model"))
    return docs.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
