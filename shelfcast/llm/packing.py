"""Packing of documents into token sequences of a fixed capacity.

A document is its ids and an end token.  Only documents longer than the capacity
are cut.  Pieces are dealt to shards at random; a shard places its pieces by best
fit, longest first, and then a local search empties sequences that are not
needed: it exchanges one document for another, two for one, or moves one, always
from the emptiest underfull sequence to a fuller one, so that the sum of squared
fills grows until nothing can improve or no fewer sequences could hold the
tokens.  The emptiest sequence of every shard is packed again together with those
of other shards, until one shard holds them all, so the waste does not grow with
the number of shards.

Defined results: a null or empty text is its end token alone; repeated rows are
packed as often as they occur, rows with a null id too; an empty table gives an
empty result; columns other than the id and the text are left out.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.bpe import tokenizer_definition
from shelfcast.llm.text import read_table, shared_folder
from shelfcast.llm.word_ids import word_ids

SHARD = 2048  # sequences packed by one task
SHARD_PIECES = 100_000  # and its most pieces, on average
TEXT_BYTES = 4 << 20  # text encoded at once
PAIRED = 16  # longest documents of a sequence that are exchanged two for one


def cut_documents(
    docs: DataFrame, definition: str, capacity: int, end: int, doc_id: str = "doc_id", text: str = "text", keep_ids: bool = False
) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(definition)
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            blocks = np.flatnonzero(np.diff(size // TEXT_BYTES, prepend=-1)) if len(size) else []
            for first, until in zip(blocks, [*blocks[1:], len(batch)]):
                part = batch.slice(first, until - first)
                ids, ends = encoder.encode(part.column(1))
                out: dict[str, list] = defaultdict(list)
                begin = 0
                for row, stop in enumerate(ends.tolist()):
                    whole = ids[begin:stop].astype("<u4").tobytes() + last
                    for piece, at in enumerate(range(0, len(whole), 4 * capacity)):
                        held = whole[at : at + 4 * capacity]
                        values = (row, piece, at // 4, len(held) // 4, zlib.crc32(held))
                        for name, value in zip(("row", "piece", "start", "length", "ids_crc32"), values):
                            out[name].append(value)
                        if keep_ids:
                            out["ids"].append(np.frombuffer(held, "<i4"))
                    begin = stop
                columns = [part.column(0).take(pa.array(out.pop("row"), pa.int64()))]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                columns += [pa.array(values, kind) for values, kind in zip(out.values(), types)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *out])

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    return docs.select(f"`{doc_id}`", f"`{text}`").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence number for each piece: longest first, each where the least room is left over."""
    home = np.zeros(len(lengths), np.int64)
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit n is set when a sequence has room for exactly n tokens
    count = 0
    sizes = lengths.tolist()
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = sizes[i]
        wide = rooms >> size
        if wide:
            room = size + (wide & -wide).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, number, count = capacity, count, count + 1
        home[i] = number
        if room > size:
            with_room[room - size].append(number)
            rooms |= 1 << (room - size)
    return home


def _exchange(giver: int, lengths: np.ndarray, home: np.ndarray, fill: np.ndarray, capacity: int) -> bool:
    """The one exchange out of ``giver`` that raises the sum of squared fills most, if any."""
    own = np.flatnonzero(home == giver)
    others = np.flatnonzero((home != giver) & (fill[home] < capacity))
    own = own[np.argsort(-lengths[own], kind="stable")]
    a, b = np.triu_indices(min(len(own), PAIRED), k=1)
    offers = [(int(i),) for i in own] + list(zip(own[a].tolist(), own[b].tolist()))
    offered = np.concatenate([lengths[own], lengths[own[a]] + lengths[own[b]]])

    # A move is an exchange for nothing: each underfull sequence also offers a document of no length.
    bins = np.unique(home[others])
    back = np.concatenate([lengths[others], np.zeros(len(bins), np.int64)])
    there = np.concatenate([home[others], bins])
    best = (0, 0, 0)
    for n, size in enumerate(offered.tolist()):
        gain = size - back
        grows = 2 * gain * (fill[there] - fill[giver] + gain)
        grows[(gain <= 0) | (gain > capacity - fill[there])] = 0
        if len(grows) and grows.max() > best[0]:
            best = (int(grows.max()), n, int(grows.argmax()))
    if not best[0]:
        return False
    _, n, m = best
    gain = offered[n] - back[m]
    home[list(offers[n])] = there[m]
    if m < len(others):
        home[others[m]] = giver
    fill[there[m]] += gain
    fill[giver] -= gain
    return True


def empty_sequences(lengths: np.ndarray, home: np.ndarray, capacity: int) -> np.ndarray:
    """``home`` after the local search; sequences that it emptied no longer occur."""
    home = home.copy()
    fill = np.bincount(home, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    improved = True
    while improved and np.count_nonzero(fill) > least:
        improved = False
        for giver in np.argsort(fill, kind="stable").tolist():
            while 0 < fill[giver] < capacity and np.count_nonzero(fill) > least and _exchange(giver, lengths, home, fill, capacity):
                improved = True
    return home


def pack(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A sequence number for each piece, with as few sequences as the search finds."""
    return empty_sequences(lengths, best_fit(lengths, capacity), capacity)


def pack_pieces(pieces: DataFrame, capacity: int, shard: int = SHARD) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; only their column ``length`` matters."""
    spark = pieces.sparkSession
    at = shared_folder(spark, "packing")
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id())
    numbered.select("*", F.col("_row").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).write.parquet(f"{at}/pieces")
    pieces = spark.read.parquet(f"{at}/pieces")
    loose = pieces.filter(F.col("length") < capacity)
    done = [pieces.filter(F.col("length") >= capacity)]

    def place(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy().astype(np.int64)
        home = pack(lengths, capacity)
        order = np.lexsort((table["_row"].to_numpy(), home))
        starts = np.flatnonzero(np.diff(home[order], prepend=-1))
        counts = np.diff(np.append(starts, len(order)))
        before = np.cumsum(lengths[order]) - lengths[order]
        # The name of a sequence is the number of its first piece, which no other sequence holds.
        names = table["_row"].to_numpy()[order][starts]
        fill = np.add.reduceat(lengths[order], starts)
        emptiest = np.arange(len(starts)) == fill.argmin()
        placed = table.take(pa.array(order))
        for name, values in (
            ("sequence_id", np.repeat(names, counts)),
            ("offset", before - np.repeat(before[starts], counts)),
            ("_again", np.repeat(emptiest, counts)),
        ):
            values = pa.array(values)
            at = placed.schema.get_field_index(name)
            placed = placed.append_column(name, values) if at < 0 else placed.set_column(at, name, values)
        return placed

    for level in range(64):
        tokens, rows = loose.agg(F.sum("length"), F.count(F.lit(1))).first()
        shards = max(1, math.ceil((tokens or 0) / (capacity * shard)), math.ceil(rows / SHARD_PIECES))
        dealt = loose.withColumn("_shard", F.pmod(F.xxhash64(F.lit(level), "_row"), F.lit(shards)))
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.schema) + ", _again boolean"
        dealt.groupBy("_shard").applyInArrow(place, schema).drop("_shard").write.parquet(f"{at}/{level}")
        placed = spark.read.parquet(f"{at}/{level}")
        if shards == 1:
            done.append(placed.drop("_again"))
            break
        done.append(placed.filter(~F.col("_again")).drop("_again"))
        loose = placed.filter("_again").drop("_again")
    return reduce(DataFrame.unionByName, done).drop("_row")


def token_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the training sequences of packed pieces that kept their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most the capacity
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, root: str, capacity: int = 4096, end: int = 1, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = read_table(spark, root, "documents")
    return pack_pieces(cut_documents(docs, tokenizer_definition(tokenizers), capacity, end), capacity)
