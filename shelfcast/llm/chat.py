"""Reply trees formatted as chat training text.

Messages point at the message they answer.  Iterated self-joins, each doubling
the distance they look up the tree, give every message its depth and the summed
score of its path.  The best-scoring leaves of each tree are chosen, the same
joins collect the messages above them, and every chosen path from root to leaf
becomes one conversation.

The template marks turns with control strings.  Where a text holds one of those,
a backslash is put inside it, so the formatted text has control strings only
where turns begin and end, and reading it back restores every text exactly.

Defined results: null texts and roles are empty ones; messages without a parent
start a tree; messages without a tree key share one tree, whose key is null;
messages whose parent is missing or that answer each other in a circle are in no
path; equal scores go to the smaller leaf; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE", "[/ROLE]")
_special = re.compile("|".join(["\\\\", *map(re.escape, CONTROL)]))
_turn = re.compile(
    r"<s>\[INST\] (?P<user>.*?) \[/INST\]"
    r"|<s>\[ROLE (?P<role>(?:[^\\\]]|\\.)*)\] (?P<other>.*?) \[/ROLE\]"
    r"| (?P<assistant>.*?)</s>",
    re.DOTALL,
)


class Turn(NamedTuple):
    role: str
    text: str
    start: int  # of the escaped text in the formatted conversation
    end: int


def escape(text: str) -> str:
    return _special.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of it that a model learns to write."""
    out, size, learn = [], 0, []
    for role, text in turns:
        if role == "user":
            before, after = "<s>[INST] ", " [/INST]"
        elif role == "assistant":
            before, after = " ", "</s>"
        else:
            before, after = f"<s>[ROLE {escape(role).replace(']', chr(92) + ']')}] ", " [/ROLE]"
        body = escape(text)
        if role == "assistant":
            learn.append((size + len(before), size + len(before) + len(body)))
        out += [before, body, after]
        size += len(before) + len(body) + len(after)
    return "".join(out), learn


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a formatted conversation."""
    turns = []
    for found in _turn.finditer(formatted):
        kind = found.lastgroup
        role = unescape(found["role"]) if kind == "other" else kind
        turns.append(Turn(role, unescape(found[kind]), *found.span(kind)))
    return turns


def ranked_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, depth, id)`` for the messages on the best ``branches`` paths of each tree.

    ``messages`` holds ``(tree, id, parent, score)`` with ids unique in a tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # never null itself, so null keys join like others
    step = messages.select("tree", "id", F.col("parent").alias("up"), F.col("score").alias("total"), F.lit(1).alias("depth")).checkpoint()
    size, jumps = step.count(), []
    # After round r, ``up`` is 2 ** r messages above; a path is no longer than its table.
    while 1 << len(jumps) <= 2 * max(1, size) and step.filter("up is not null").limit(1).count():
        jumps.append(step.filter("up is not null").select("tree", F.col("id").alias("at"), "up"))
        above = step.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("depth").alias("higher"))
        step = (
            step.filter("up is null")
            .union(
                step.filter("up is not null")
                .join(above, ["tree", "up"])
                .select("tree", "id", F.col("next").alias("up"), F.col("total") + F.col("more"), F.col("depth") + F.col("higher"))
            )
            .checkpoint()
        )
    rooted = step.filter("up is null")
    leaves = rooted.join(messages.select("tree", F.col("parent").alias("id")), ["tree", "id"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.desc("total"), "id")
    chosen = leaves.withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches)
    path = chosen.select("tree", F.col("id").alias("leaf"), F.col("id").alias("at"))
    for jump in jumps:
        path = path.union(path.join(jump, ["tree", "at"]).select("tree", "leaf", F.col("up").alias("at"))).checkpoint()
    found = path.withColumnRenamed("at", "id").join(rooted.select("tree", "id", "depth"), ["tree", "id"])
    return found.withColumn("tree", F.col("tree")["tree"])


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One conversation per chosen path of ``(tree, id, parent, score, role, text)``.

    Returns ``(tree, leaf, chat)`` where ``chat`` holds the ``formatted`` text and
    its ``learn`` spans of (start, end) in code points.
    """
    texts = messages.select(F.struct("tree").alias("tree"), "id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = (
        ranked_paths(messages.select("tree", "id", "parent", "score"), branches)
        .withColumn("tree", F.struct("tree"))
        .join(texts, ["tree", "id"])
        .groupBy("tree", "leaf")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    )
    kind = pa.struct([("formatted", pa.string()), ("learn", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])

    @F.arrow_udf("struct<formatted:string,learn:array<struct<start:int,end:int>>>")
    def chat(lists: pa.Array) -> pa.Array:
        out = []
        for turns in lists:
            text, learn = format_turns([(t["role"], t["text"]) for t in turns.as_py()])
            out.append({"formatted": text, "learn": [{"start": a, "end": b} for a, b in learn]})
        return pa.array(out, kind)

    return turns.select("tree.tree", "leaf", chat("turns").alias("chat"))


def chat_turns(chat: Column) -> Column:
    """The turns read back from a formatted conversation, and the text under its ``learn`` spans."""
    kind = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())])

    @F.arrow_udf("struct<turns:array<struct<role:string,text:string>>,learned:string>")
    def read(chats: pa.Array) -> pa.Array:
        out = []
        for chat in chats.to_pylist():
            turns = [{"role": t.role, "text": t.text} for t in read_turns(chat["formatted"])]
            learned = "".join(unescape(chat["formatted"][s["start"] : s["end"]]) for s in chat["learn"])
            out.append({"turns": turns, "learned": learned})
        return pa.array(out, kind)

    return read(chat)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``(conv_id, turn, role, text)`` and digest what is read back from its text.

    Every turn answers the one before it; equal turn numbers are ordered by role,
    then text.
    """
    place = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    messages = turns.select(
        F.col("conv_id").alias("tree"),
        F.row_number().over(place).alias("id"),
        F.length("text").cast("long").alias("score"),
        "role",
        "text",
    )
    messages = messages.withColumn("score", F.coalesce("score", F.lit(0))).withColumn("parent", F.when(F.col("id") > 1, F.col("id") - 1)).checkpoint()
    read = format_trees(messages).withColumn("read", chat_turns(F.col("chat")))
    back = F.col("read.turns")
    lines = F.array_join(F.transform(back, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size(back).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("read.learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("read.learned"), 256).alias("loss_sha256"),
        F.length("chat.formatted").cast("long").alias("formatted_chars"),
    )
