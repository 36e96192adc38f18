"""Removal of long byte strings that occur more than once in a corpus.

A byte goes when some string of ``LENGTH`` bytes covering it also starts at
another place, in the same document or another one.

Sorting all suffixes of a large corpus would move far more data than the corpus
holds, so the work is first dealt out by content.  Every window of ``LENGTH``
bytes has an anchor: its substring of ``GRAM`` bytes with the smallest hash.
Equal windows have equal anchors, so neighbouring windows with the same anchor
form a stretch that only needs comparing with stretches of the same anchor.
Stretches that are equal as a whole, as inside copies, are settled by counting.
The others, where copies begin, end or differ, are suffix-sorted in groups by
the difference-cover method: sort the sampled triples, recurse on their names,
merge in the remaining suffixes, then compare the first ``LENGTH`` bytes of
neighbours.  A phrase with very many surroundings has more stretches than one
task should sort; their windows are dealt out once more, each by its own
content, and counted.

Defined results: null and empty texts, and texts shorter than ``LENGTH``, lose
nothing; repeated rows are copies of each other; documents never match across
their borders; an empty table gives an empty result; other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import free_prefix, hash_filter, passes, read_table, set_aside

LENGTH = 200  # bytes of a repeat
GRAM = 32  # bytes of an anchor
PIECE = 1 << 20  # bytes looked at together
CROWD = 2048  # different stretches of an anchor, of at most 368 bytes each, that are sorted together

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of ``data[start:end]``, modulo 2 ** 64."""
    if base not in _powers:
        up, down = np.full(PIECE + 1, base, np.uint64), np.full(PIECE + 1, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers[base] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    up, down = _powers[base]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], dtype=np.uint64, out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * down[starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Arrays of (anchor hash, content hash, first window, number of windows), piece by piece."""
    for start in range(0, max(0, len(text) - LENGTH + 1), PIECE - LENGTH + 1):
        data = np.frombuffer(text[start : start + PIECE], np.uint8)
        grams = np.arange(len(data) - GRAM + 1)
        hashes = _range_hashes(data, grams, grams + GRAM, _BASES[0])
        least = (hashes & np.uint64(-PIECE % (1 << 64))) | grams.astype(np.uint64)  # the place decides ties
        width, span = LENGTH - GRAM + 1, 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        place = (least & np.uint64(PIECE - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        count = np.diff(np.r_[first, len(place)])
        content = _range_hashes(data, first, first + count + LENGTH - 1, _BASES[1])
        yield hashes[place[first]].view(np.int64), content.view(np.int64), first + start, count


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``symbols`` (positive, below 2 ** 31) by difference cover."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: list(symbols[i:])), np.int64)
    s = np.r_[symbols, 0, 0, 0].astype(np.int64)
    sample = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]  # a 1-sample more when n = 1 mod 3
    ones = len(np.arange(1, n + (n % 3 == 1), 3))
    top = int(s.max()) + 1
    pairs = s[:-1] * top + s[1:]
    if top * top * max(top, n + 3) >= 1 << 63:  # a third part would not fit beside them
        pairs = np.unique(pairs, return_inverse=True)[1]
    triples = pairs[sample] * top + s[np.minimum(sample + 2, n + 2)]
    _, names = np.unique(triples, return_inverse=True)
    if names.max() + 1 < len(sample):
        order = suffix_array(names + 1)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    ordered = sample[order]
    ordered = ordered[ordered < n]
    rest = np.arange(0, n, 3)
    size = len(sample) + 2
    rest = rest[np.argsort(s[rest] * size + rank[rest + 1], kind="stable")]
    # Among the sampled suffixes that start one or two places behind a multiple of three,
    # how many are smaller than each of the rest: both kinds are sorted by their own key.
    one, two = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    below = np.searchsorted(s[one] * size + rank[one + 1], s[rest] * size + rank[rest + 1])
    key = lambda i: pairs[i] * size + rank[i + 2]
    below += np.searchsorted(key(two), key(rest))
    out = np.empty(n, np.int64)
    at = below + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[at] = True
    out[at] = rest
    out[~taken] = ordered
    return out


def repeated_windows(parts: list[bytes]) -> list[np.ndarray]:
    """Per part, the windows that also occur elsewhere in ``parts``."""
    sizes = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(p + b"\0" for p in parts), np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    symbols = data.astype(np.int64) + 2
    symbols[ends] = 1
    order = suffix_array(symbols)
    order = order[order + LENGTH <= ends[np.searchsorted(ends, order)]]  # whole windows only
    eight = np.zeros(len(data), np.uint64)
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    for i in range(8):
        eight |= padded[i : i + len(data)] << np.uint64(8 * i)
    same = np.arange(len(order) - 1)
    for step in range(0, LENGTH, 8):
        same = same[eight[order[same] + step] == eight[order[same + 1] + step]]
    found = np.zeros(len(data), bool)
    found[order[same]] = found[order[same + 1]] = True
    return [np.flatnonzero(found[end - size : end]) for end, size in zip(ends, sizes)]


def window_hashes(part: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every window: 128 bits, so equal ones mean equal bytes."""
    data, first = np.frombuffer(part, np.uint8), np.arange(len(part) - LENGTH + 1)
    v, w = (_range_hashes(data, first, first + LENGTH, base).view(np.int64) for base in _BASES)
    return v, w


def counted_runs(stretches: DataFrame) -> DataFrame:
    """``(h, c, runs)`` of windows found more than once among ``(h, c, v, w)``, where ``v`` and ``w`` list window hashes."""
    windows = stretches.select("h", "c", F.posexplode(F.arrays_zip("v", "w")).alias("at", "x")).select("h", "c", "at", "x.v", "x.w")
    again = windows.groupBy("v", "w").agg(F.count(F.lit(1)).alias("places")).filter("places > 1").select("v", "w")
    places = windows.join(again, ["v", "w"]).groupBy("h", "c").agg(F.sort_array(F.collect_list(F.col("at").cast("long"))).alias("at"))
    first = F.filter("at", lambda x, i: (i == 0) | (F.get("at", F.greatest(i - 1, F.lit(0))) != x - 1))
    last = F.filter("at", lambda x, i: F.coalesce(F.get("at", i + 1) != x + 1, F.lit(True)))
    runs = F.zip_with(first, last, lambda a, b: F.struct(a.alias("at"), (b - a + 1).alias("many")))
    return places.select("h", "c", runs.alias("runs"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(id, t, spans)`` for the rows of ``(id, t, text)`` that hold repeats.

    ``spans`` lists (first window, number of windows) of repeated windows;
    ``t`` tells texts with equal ids apart.
    """
    id_type = docs.schema["id"].dataType.simpleString()

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                for found in stretches((text.as_py() or "").encode()):
                    row = pa.array(np.full(len(found[0]), i))
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"].take(row), batch["t"].take(row), *map(pa.array, found)], ["id", "t", "h", "c", "first", "n"]
                    )

    rows = docs.mapInArrow(outline, f"id {id_type}, t bigint, h bigint, c bigint, first bigint, n bigint")
    kinds = rows.groupBy("h", "c").agg(F.count(F.lit(1)).alias("copies"))
    anchors = kinds.groupBy("h").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("places")).filter("places > 1")
    kinds = kinds.join(anchors, "h").select("h", "c", "copies", "kinds").checkpoint()
    mixed = kinds.filter("kinds > 1")
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(mixed, "h"))

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                body = (text.as_py() or "").encode()
                for h, c, first, n in stretches(body):
                    keep = np.flatnonzero(passes(wanted.value, h))
                    if len(keep):
                        parts = [body[a : a + b + LENGTH - 1] for a, b in zip(first[keep], n[keep])]
                        yield pa.RecordBatch.from_arrays([pa.array(h[keep]), pa.array(c[keep]), pa.array(parts, pa.binary())], ["h", "c", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suffix-sort stretches in groups that keep an anchor's stretches together; of crowded ones, hash the windows."""
        held: list[tuple[int, int, bytes]] = []
        size = 0
        lists, names = pa.list_(pa.int64()), ["h", "c", "at", "many", "v", "w"]

        def settle() -> pa.RecordBatch:
            windows = repeated_windows([part for _, _, part in held])
            runs = [np.split(w, np.flatnonzero(np.diff(w) > 1) + 1) if len(w) else [] for w in windows]
            hits = [([int(r[0]) for r in rs], [len(r) for r in rs]) for rs in runs]
            arrays = [pa.array([x[0] for x in held], pa.int64()), pa.array([x[1] for x in held], pa.int64())]
            arrays += [pa.array([x[k] for x in hits], lists) for k in (0, 1)] + [pa.nulls(len(held), lists)] * 2
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            crowded = batch.filter(batch["crowded"])
            for start in range(0, crowded.num_rows, 500):
                some = crowded.slice(start, 500)
                hashes = [window_hashes(part.as_py()) for part in some["part"]]
                arrays = [some["h"], some["c"], *[pa.nulls(len(some), lists)] * 2, *[pa.array([x[k] for x in hashes], lists) for k in (0, 1)]]
                yield pa.RecordBatch.from_arrays(arrays, names)
            batch = batch.filter(pc.invert(batch["crowded"]))
            for h, c, part in zip(*(batch[k].to_pylist() for k in ("h", "c", "part"))):
                if held and h != held[-1][0] and size > PIECE // 4:
                    yield settle()
                    held, size = [], 0
                held.append((h, c, part))
                size += len(part) + 1
        if held:
            yield settle()

    compared = (
        docs.mapInArrow(contents, "h bigint, c bigint, part binary")
        .groupBy("h", "c").agg(F.min("part").alias("part"))
        .join(mixed.select("h", "c", (F.col("kinds") > CROWD).alias("crowded")), ["h", "c"])
        .repartition("h", F.when(F.col("crowded"), F.col("c")))
        .sortWithinPartitions("h")
        .mapInArrow(compare, "h bigint, c bigint, at array<bigint>, many array<bigint>, v array<bigint>, w array<bigint>")
        .filter("size(at) > 0 or v is not null")
        .checkpoint()
    )
    edges = compared.filter("v is null").select("h", "c", F.arrays_zip("at", "many").alias("runs"))
    edges = edges.union(counted_runs(compared.filter("v is not null")))
    verdicts = (
        kinds.filter("copies > 1").select("h", "c", F.lit(None).cast("array<struct<at:bigint,many:bigint>>").alias("runs"))
        .union(edges.join(kinds.filter("copies = 1").select("h", "c"), ["h", "c"], "left_semi"))
        .checkpoint()
    )
    whole = F.array(F.struct("first", "n"))
    partly = F.transform("runs", lambda r: F.struct((F.col("first") + r["at"]).alias("first"), r["many"].alias("n")))
    return (
        rows.join(verdicts, ["h", "c"])
        .select("id", "t", F.when(F.col("runs").isNull(), whole).otherwise(partly).alias("spans"))
        .groupBy("id", "t")
        .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a struct ``repeats``: n_removed, n_spans and the ``kept`` bytes."""

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def cut(texts: pa.Array, firsts: pa.Array, counts: pa.Array) -> pa.Array:
        out = []
        for body, first, count in zip(texts, firsts, counts):
            body = (body.as_py() or "").encode()
            change = np.zeros(len(body) + 1, np.int64)
            if first.is_valid:
                start = first.values.to_numpy()
                np.add.at(change, start, 1)
                np.add.at(change, start + count.values.to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))
            kept = np.frombuffer(body, np.uint8)[~gone].tobytes() if spans else body
            out.append({"n_removed": len(body) - len(kept), "n_spans": spans, "kept": kept})
        return pa.array(out, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    p = free_prefix(docs)
    key, spans = f"{p}t", f"{p}spans"
    marked = docs.withColumn(key, F.xxhash64(F.col(f"`{text}`")))
    found = repeated_spans(marked.select(F.col(f"`{doc_id}`").alias("id"), F.col(key).alias("t"), F.col(f"`{text}`").alias("text")))
    found = found.select(F.col("id").alias(f"{p}id"), F.col("t").alias(f"{p}text"), F.col("spans").alias(spans))
    same = marked[doc_id].eqNullSafe(found[f"{p}id"]) & (marked[key] == found[f"{p}text"])
    joined = marked.join(found, same, "left")
    parts = [F.transform(spans, lambda s: s["first"]), F.transform(spans, lambda s: s["n"])]
    return joined.select(*[marked[f"`{c}`"] for c in docs.columns], cut(F.col(f"`{text}`"), *parts).alias("repeats"))


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from their texts; a character cut in half becomes a replacement character."""
    docs, restored = set_aside(docs, "doc_id", "text")
    cut = remove_repeats(docs)
    left = F.when(F.col("text").isNull() | (F.col("repeats.n_removed") == 0), F.col("text")).otherwise(F.make_valid_utf8(F.col("repeats.kept").cast("string")))
    return cut.withColumn("text", left).select(*restored)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats strings of 200 bytes found elsewhere, and a digest of the rest."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.col("repeats.n_removed").alias("n_removed"),
        F.col("repeats.n_spans").alias("n_spans"),
        F.sha2(F.col("repeats.kept"), 256).alias("kept_sha256"),
    )
