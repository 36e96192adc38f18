"""Token ids of many texts at once, as the tokenizers library gives them.

For vocabularies that drop white space, lower-case a text and split it by a
pattern.  Texts are split at ASCII white space, every distinct word is encoded
once and remembered, and the ids of whole texts are gathered as arrays.  Words of
plain Latin letters, digits and signs go straight to the library's merge model;
every other word takes the library's full way, normalisation included.
"""

from __future__ import annotations

import functools
import json
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

REMEMBERED = 600_000  # words a worker keeps, about
PLAIN = "[!-~¡-ž]*"  # neither white space nor combining characters


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {b: b for b in own} | {b: 256 + n for n, b in enumerate(others)}


class WordIds:
    """Encodes batches of texts by their distinct words."""

    def __init__(self, definition: str) -> None:
        import regex
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.merge = self.library.model.tokenize
        parts = json.loads(definition)
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        special = "|".join(regex.escape(t["content"]) for t in parts["added_tokens"])
        self.plain = regex.compile(f"(?!.*(?:{special})){PLAIN}" if special else PLAIN).fullmatch
        self.characters = byte_characters()
        self.forget()

    def forget(self) -> None:
        self.words: dict[str, int] = {}
        self.of_piece: dict[str, list[int]] = {}
        self.flat, self.ends = array("I"), array("q", [0])

    def word(self, word: str) -> list[int]:
        if not self.plain(word):
            return self.library.encode(word, add_special_tokens=False).ids
        ids: list[int] = []
        for piece in self.pieces(word.lower()):
            known = self.of_piece.get(piece)
            if known is None:
                letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.characters)
                known = self.of_piece[piece] = [t.id for t in self.merge(letters)]
            ids += known
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (unsigned 32 bits), and where each text ends; a null text has none."""
        if len(self.words) > REMEMBERED:
            self.forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        places = np.empty(len(words.dictionary), np.int64)
        for n, word in enumerate(words.dictionary.to_pylist()):
            place = self.words.get(word)
            if place is None:
                place = self.words[word] = len(self.words)
                self.flat.extend(self.word(word))
                self.ends.append(len(self.flat))
            places[n] = place
        flat, ends = np.array(self.flat, np.uint32), np.array(self.ends, np.int64)
        at = places[words.indices.to_numpy()]
        lengths = ends[at + 1] - ends[at]
        until = np.concatenate([[0], np.cumsum(lengths)])
        ids = flat[np.repeat(ends[at] - until[:-1], lengths) + np.arange(until[-1])]
        return ids, until[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]


@functools.lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """The encoder of a tokenizer file's text, one per worker process."""
    return WordIds(definition)
