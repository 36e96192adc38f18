"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training documents.  The most frequent ones, as many
as it takes to cover most of the text, are the model's own vocabulary, the leaves of
a binary tree; all others form one further leaf.  The recurrent state decides at every
branch, so a word's cost grows with the logarithm of the vocabulary.  Within the leaf
of all other words, each has its share of the smoothed corpus counts.

The weights start from a fit of a few documents.  Then every task trains a
copy on its own documents and the copies are averaged by the tokens they saw, so
all training documents take part.  A task holds a few megabytes of text at a time,
however large the input's splits are.  Training
is truncated backpropagation: gradients stop at a window's edge, the state does
not.  Scoring carries the state through whole documents in the same way.

Counts return to the documents through a join: each block of documents asks for
its own distinct words, once.

Defined results: a null or empty text is its end token alone; repeated rows are
scored alike; without training documents every count is 0; an empty table gives
an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelfcast.llm.text import read_table

CLASSES, WORDS = 32, 32  # their product is the least vocabulary of the model
COVERED = 0.8  # share of all training tokens that are words of the model's own
STATE = 24
LANES, WINDOW = 256, 16  # places read side by side, steps of a gradient
RATE = 0.15
SCORED = 1 << 15  # words that go down the tree together in scoring
WARM_UP = 2000  # documents that the first weights are fitted on, before all of them take part
START = -1  # input before the first word: the last row of the input weights
BLOCK = 1024  # weights that travel together
TEXT = 1 << 24  # bytes of text that a task holds at once, about
END = xxh3_64_intdigest(b"")


def tokens(text: str | None) -> np.ndarray:
    """64-bit hashes of the words, ASCII letters in lower case, and of one end token."""
    words = text.encode().lower().split() if text else []  # splits at ASCII white space only
    return np.fromiter(map(xxh3_64_intdigest, (*words, b"")), np.uint64, len(words) + 1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def classes_for(words: int) -> int:
    """The side of the square of ids that holds so many words; the square itself is the id of all other words."""
    return max(CLASSES, math.ceil(math.sqrt(words)))


def leaf_chances(counts: np.ndarray, total: int) -> np.ndarray:
    """How often each model id occurs: the model's own words, ids not in use yet, and all other words as the last."""
    chances = np.full(classes_for(len(counts)) ** 2 + 1, 1e-3)
    chances[: len(counts)] = counts
    chances[-1] = max(1e-3, total - counts.sum())
    return chances


def word_tree(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A binary tree over ids in order, each branch halving what its ids weigh together.

    Returns per branch the first id on its right, its two children (-1: a single id) and
    the log-odds of going right.
    """
    until = np.concatenate([[0.0], np.cumsum(chances)])
    low, high = np.array([0]), np.array([len(chances)])
    splits, children, odds, made = [], [], [], 1
    while len(low):
        middle = np.clip(np.searchsorted(until, (until[low] + until[high]) / 2), low + 1, high - 1)
        splits.append(middle)
        odds.append(np.log((until[high] - until[middle]) / (until[middle] - until[low])))
        ends = np.stack([low, middle, middle, high]).reshape(2, 2, -1)  # side, end, branch
        more = ends[:, 1] - ends[:, 0] > 1
        child = np.full(more.shape, -1)
        child.T[more.T] = made + np.arange(np.count_nonzero(more))
        made += np.count_nonzero(more)
        children.append(child)
        low, high = ends[:, 0].T[more.T], ends[:, 1].T[more.T]
    return np.concatenate(splits), np.concatenate(children, axis=1).astype(np.int32), np.concatenate(odds)


class Lanes:
    """Documents laid end to end in parallel lanes, longest lane first."""

    def __init__(self, docs: list[np.ndarray]) -> None:
        lanes: list[list[int]] = [[] for _ in range(min(LANES, len(docs)))]
        filled = np.zeros(len(lanes), np.int64)
        for d in np.argsort([-len(x) for x in docs], kind="stable"):
            lane = int(filled.argmin())
            lanes[lane].append(int(d))
            filled[lane] += len(docs[d])
        order = np.argsort(-filled)
        self.lengths = filled[order]
        shape = (int(filled.max(initial=0)), len(lanes))
        self.target, self.seen = np.zeros(shape, np.int32), np.full(shape, START, np.int32)
        self.doc = np.full(shape, -1, np.int32)
        for column, lane in enumerate(order):
            at = 0
            for d in lanes[lane]:
                ids, end = docs[d], at + len(docs[d])
                self.target[at:end, column] = ids
                self.seen[at + 1 : end, column] = ids[:-1]
                self.doc[at:end, column] = d
                at = end

    def windows(self) -> Iterator[tuple[slice, int]]:
        """Steps of each window, and how many lanes still have words; fewer lanes make longer windows."""
        at = 0
        while at < len(self.target):
            width = int(np.count_nonzero(self.lengths > at))
            end = at + max(WINDOW, SCORED // width)
            yield slice(at, end), width
            at = end


class GatedModel:
    """A gated recurrent unit whose words are leaves of a binary tree, in numpy.

    A word's probability is the product of the decisions on its way down the tree, so
    all words together have probability 1 and a word costs about as many steps as it
    has bits of information, however large the vocabulary is.
    """

    def __init__(self, weights: dict[str, np.ndarray], chances: np.ndarray) -> None:
        self.w = weights
        self.classes = math.isqrt(len(chances))
        self.split, self.child, _ = word_tree(chances)
        self.squares = {k: np.full((len(v), 1), 1e-4, np.float32) for k, v in weights.items()}

    @classmethod
    def from_counts(cls, counts: np.ndarray, total: int, seed: int = 5) -> GatedModel:
        """A model that begins as word frequencies; ``counts`` are those of its own words, by id."""
        chances = leaf_chances(counts, total)
        random = np.random.default_rng(seed)
        new = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        _, _, bias = word_tree(chances)
        branch = np.zeros((len(bias), STATE + 1), np.float32)
        branch[:, STATE] = bias
        return cls({"inputs": new(len(chances) + 1, 3 * STATE), "recur": new(STATE, 3 * STATE), "branch": branch}, chances)

    def read(self, seen: np.ndarray, state: np.ndarray, steps: list[tuple] | None = None) -> np.ndarray:
        """States after each step; a document's first step starts from zero.  ``steps`` gathers what gradients need."""
        states = np.empty((*seen.shape, STATE), np.float32)
        for t, ids in enumerate(seen):
            before = state * (ids != START)[:, None]
            x, u = self.w["inputs"].take(ids, axis=0, mode="wrap"), before @ self.w["recur"]
            gates = sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
            keep, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
            states[t] = state = new + keep * (before - new)
            if steps is not None:
                steps.append((before, u[:, 2 * STATE :], keep, reset, new))
        return states

    def likelihood(self, states: np.ndarray, target: np.ndarray, learn: list[tuple] | None = None) -> np.ndarray:
        """Natural log-probability of each target; ``learn`` gathers gradients, those of the states last.

        Targets in order of their ids go down the tree together: those at one branch are neighbours.
        """
        order = np.argsort(target, kind="stable")
        ids, x, at = target[order], states.take(order, axis=0), np.arange(len(target))
        node, total, back = np.zeros(len(ids), np.int32), np.zeros(len(ids)), np.zeros_like(states)
        while len(at):
            branch = self.w["branch"].take(node, axis=0)
            score = np.einsum("ij,ij->i", x, branch[:, :STATE]) + branch[:, STATE]
            right = ids >= self.split.take(node)
            if learn is None:
                wrong = np.where(right, -score, score)
                total[at] -= np.maximum(wrong, 0) + np.log1p(np.exp(-np.abs(wrong)))
            else:
                off = (sigmoid(score) - right)[:, None]
                first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
                moves = np.empty_like(branch)
                np.multiply(x, off, out=moves[:, :STATE])
                moves[:, STATE:] = off
                learn.append((node[first], np.add.reduceat(moves, first, axis=0)))
                branch *= off
                if len(at) == len(back):
                    back += branch[:, :STATE]
                else:
                    back[at] += branch[:, :STATE]
            node = self.child[right.view(np.int8), node]
            on = np.flatnonzero(node >= 0)
            if len(on) < len(at):
                at, ids, x, node = at[on], ids[on], x.take(on, axis=0), node[on]
        found = np.empty_like(total)
        found[order] = total
        if learn is not None:
            states_grad = np.empty_like(back)
            states_grad[order] = back
            learn.append((None, states_grad))
        return found

    def train(self, docs: list[np.ndarray], rate: float = RATE) -> None:
        """One pass of truncated backpropagation over the documents.

        They are laid end to end and read from many places at once, so that one very
        long document takes no longer than many short ones.
        """
        target = np.concatenate(docs)
        seen = np.r_[START, target[:-1]]
        seen[np.cumsum([0, *map(len, docs[:-1])])] = START
        lanes = min(LANES, max(1, len(target) // WINDOW))
        length = -(-len(target) // lanes)
        fill = lanes * length - len(target)
        target, seen = (np.pad(x, (0, fill), constant_values=START).reshape(lanes, length).T for x in (target, seen))
        state = np.zeros((lanes, STATE), np.float32)
        for at in range(0, length, WINDOW):
            state = self._learn(seen[at : at + WINDOW], target[at : at + WINDOW], state, rate)

    def _learn(self, seen: np.ndarray, target: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One step of gradient descent; the state after it."""
        real, cache, learn = target != START, [], []
        states = self.read(seen, state, cache)
        self.likelihood(states[real], target[real], learn)
        above = np.zeros_like(states)
        above[real] = learn.pop()[1]
        gates, inner = np.empty((*seen.shape, 3 * STATE), np.float32), np.empty((*seen.shape, 3 * STATE), np.float32)
        later, back = np.zeros_like(state), self.w["recur"].T.copy()
        for t in range(len(seen) - 1, -1, -1):
            before, u, keep, reset, new = cache[t]
            d = above[t] + later
            d_new = d * (1 - keep) * (1 - new * new)
            gates[t, :, :STATE] = d * (before - new) * keep * (1 - keep)
            gates[t, :, STATE : 2 * STATE] = d_new * u * reset * (1 - reset)
            gates[t, :, 2 * STATE :] = d_new
            inner[t] = gates[t]
            inner[t, :, 2 * STATE :] *= reset
            later = (d * keep + inner[t] @ back) * (seen[t] != START)[:, None]
        before = np.concatenate([c[0] for c in cache])
        by_word = np.argsort(seen, axis=None, kind="stable")
        words = seen.ravel()[by_word]
        first = np.flatnonzero(np.diff(words, prepend=START - 1))
        rows = np.add.reduceat(gates.reshape(-1, 3 * STATE).take(by_word, axis=0), first, axis=0)
        self._step("inputs", words[first], rows, rate)
        self._step("recur", np.arange(STATE), before.T @ inner.reshape(-1, 3 * STATE), rate)
        self._step("branch", np.concatenate([n for n, _ in learn]), np.concatenate([g for _, g in learn]), rate)
        return states[-1]

    def _step(self, name: str, at: np.ndarray, grad: np.ndarray, rate: float) -> None:
        """Moves the rows ``at``; rows that have moved much move less."""
        grad = grad / np.float32(LANES)
        squares = self.squares[name][at] + np.einsum("ij,ij->i", grad, grad)[:, None] / grad.shape[1]
        self.squares[name][at] = squares
        self.w[name][at] -= rate * grad / np.sqrt(squares)

    def score(self, docs: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole document, before shares among all other words."""
        lanes, total = Lanes(docs), np.zeros(len(docs))
        state = np.zeros((lanes.target.shape[1], STATE), np.float32)
        for steps, width in lanes.windows():
            states = self.read(lanes.seen[steps, :width], state[:width])
            state = states[-1]
            doc = lanes.doc[steps, :width]
            real = doc >= 0
            total += np.bincount(doc[real], self.likelihood(states[real], lanes.target[steps, :width][real]), len(docs))
        return total


def model_ids(hashes: np.ndarray, own: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Model ids of hashed words: their place among the frequent ones, or the id of all others."""
    other = classes_for(len(own)) ** 2
    if not len(own):
        return np.full(len(hashes), other, np.int64)
    at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
    return np.where(own[at] == hashes, places[at], other)


def frequent_words(counts: DataFrame) -> tuple[pa.Table, int, int]:
    """The model's own words among ``(h, c)``, frequent ones first, with the number of all tokens and words.

    They cover ``COVERED`` of the tokens, so their number grows with the corpus.
    """
    seen = counts.filter("c > 0")
    sizes = seen.groupBy("c").agg(F.count(F.lit(1)).alias("words")).toArrow().sort_by([("c", "descending")])
    c, words = sizes["c"].to_numpy(), sizes["words"].to_numpy()
    total, distinct = int((c * words).sum()), int(words.sum())
    enough = (np.cumsum(c * words) >= COVERED * total) & (np.cumsum(words) >= min(CLASSES * WORDS, distinct))
    least = int(c[enough.argmax()]) if len(c) else 1
    return seen.filter(F.col("c") >= least).toArrow().sort_by([("c", "descending"), ("h", "ascending")]), total, distinct


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    """All weights in blocks, the last one filled up with zeros."""
    flat = np.concatenate([weights[k].ravel() for k in sorted(weights)])
    return np.pad(flat, (0, -len(flat) % BLOCK)).reshape(-1, BLOCK)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``TEXT`` bytes of text, single documents kept whole."""
    until = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    edges = np.flatnonzero(np.diff(until // TEXT, prepend=0))
    for low, high in zip([0, *edges], [*edges, len(until)]):
        if high > low:
            yield batch.slice(low, high - low)


def _trained(docs: DataFrame, own: np.ndarray, places: np.ndarray, start: dict, chances: np.ndarray) -> DataFrame:
    """Changes of the weights per partition of the ``(text, held_out)`` rows, with the tokens they saw."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = GatedModel({k: v.copy() for k, v in start.items()}, chances), 0
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            texts = [t.as_py() for t, held in zip(batch["text"], batch["held_out"]) if not held.as_py()]
            ids = [model_ids(tokens(t), own, places) for t in texts]
            if ids:
                model.train(ids)
                seen += sum(map(len, ids))
        if seen:
            change = (_flat(model.w) - _flat(start)).astype(np.float16)  # half the bytes, and precise enough for a change
            moved = np.flatnonzero(change.any(axis=1))
            rows = [np.r_[-1, moved], [b"", *(change[i].tobytes() for i in moved)], np.full(len(moved) + 1, seen)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, rows)), ["place", "change", "seen"])

    return docs.mapInArrow(train, "place bigint, change binary, seen bigint")


def _average(parts: DataFrame, start: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """``start`` with the average of all changes, by the tokens seen; block -1 only tells those."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, change, seen in zip(*(batch[k] for k in ("place", "change", "seen"))):
                change = np.frombuffer(change.as_py(), np.float16) if place.as_py() >= 0 else np.ones(1)
                sums[place.as_py()] = sums.get(place.as_py(), 0) + change.astype(np.float64) * seen.as_py()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()])], ["place", "total"])

    found = parts.repartition("place").mapInArrow(add, "place bigint, total binary").toArrow()  # one row per block
    totals = {p.as_py(): np.frombuffer(t.as_py()) for p, t in zip(found["place"], found["total"])}
    seen, flat, out, at = totals.pop(-1, np.ones(1))[0], _flat(start), {}, 0
    for place, total in totals.items():
        flat[place] += (total / seen).astype(np.float32)
    for name in sorted(start):
        out[name] = flat.ravel()[at : at + start[name].size].reshape(start[name].shape)
        at += start[name].size
    return out


def in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``block`` number: neighbours with about ``TEXT`` bytes of text, however large the input's splits are."""
    mean = docs.agg(F.avg(F.octet_length("text"))).first()[0] or 1
    return docs.withColumn("block", F.floor(F.monotonically_increasing_id() / max(1, int(TEXT / max(1, mean)))))


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``(id, text, held_out)``; rows held out are not learned from."""
    docs = in_blocks(docs)
    id_type = docs.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for whole in batches for piece in _pieces(whole)):
            found = [tokens(t.as_py()) for t in batch["text"]]
            blocks, learned = batch["block"].to_numpy(), ~batch["held_out"].to_numpy(zero_copy_only=False)
            edges = np.flatnonzero(np.diff(blocks)) + 1
            for low, high in zip([0, *edges], [*edges, len(blocks)]):
                words, place = np.unique(np.concatenate(found[low:high]), return_inverse=True)
                times = np.bincount(place, np.repeat(learned[low:high], list(map(len, found[low:high]))), len(words))
                columns = [np.full(len(words), blocks[low]), words.view(np.int64), times.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "h", "c"])

    asked = docs.select("block", "text", "held_out").mapInArrow(count, "block bigint, h bigint, c bigint").checkpoint()
    counts = asked.groupBy("h").agg(F.sum("c").alias("c"))
    top, total, distinct = frequent_words(counts)
    own = top["h"].to_numpy().view(np.uint64)
    order = np.argsort(own)
    places, own = order.astype(np.int64), own[order]
    # Counts of the other words plus one each, and one for all unseen words.
    others = total + distinct + 1 - int(top["c"].to_numpy().sum()) - len(own)

    text = docs.select("text", "held_out")
    start, chances = GatedModel.from_counts(top["c"].to_numpy(), total).w, leaf_chances(top["c"].to_numpy(), total)
    first = _average(_trained(text.limit(WARM_UP), own, places, start, chances), start)
    weights = _average(_trained(text, own, places, first, chances), first)

    def score(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame({c: [] for c in ("id", "held_out", "n_tokens", "n_known", "base_score", "score")})
        found = [tokens(t) for t in block.text]
        sizes = np.array(list(map(len, found)))
        hashes = np.concatenate(found)
        known = known.drop_duplicates("h").sort_values("h")
        times = known.c.to_numpy()[np.searchsorted(known.h.to_numpy(), hashes.view(np.int64))]
        ids = model_ids(hashes, own, places)
        doc = np.repeat(np.arange(len(found)), sizes)
        add = lambda x: np.bincount(doc, x, len(found))
        share = np.where(ids == classes_for(len(own)) ** 2, np.log10((times + 1) / max(1, others)), 0.0)
        model = GatedModel(weights, chances).score(np.split(ids, np.cumsum(sizes)[:-1]))
        return pd.DataFrame({
            "id": block.id, "held_out": block.held_out, "n_tokens": sizes, "n_known": add(times > 0).astype(np.int64),
            "base_score": add(np.log10((times + 1) / (total + distinct + 1))), "score": model / np.log(10) + add(share),
        })

    answers = asked.select("block", "h").join(counts, "h").select(F.col("block").alias("part"), "h", "c")
    return (
        docs.groupBy("block")
        .cogroup(answers.groupBy("part"))
        .applyInPandas(score, f"id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
        .withColumn("train_tokens", F.lit(total).cast("long"))
    )


def document_scores(spark: SparkSession, root: str, folds: int = 7, fold: int = 2) -> DataFrame:
    """Log-likelihood of every document; one fold of the ids is held out from training."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("id"), "text", held.alias("held_out"))
    return score_documents(docs).select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
