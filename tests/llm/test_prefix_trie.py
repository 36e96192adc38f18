"""The prefix tree of conversations against one built turn by turn.  All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from shelfcast.llm import prefix_trie


def expected_nodes(turns, conversations=()):
    """Every node by walking all prefixes of all conversations."""
    talks = {c: [] for c in conversations if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            told = (role or "", text or "")
            digest = hashlib.sha256(f"{len(told[0])}:{told[0]}{told[1]}".encode()).digest()
            talks.setdefault(c, []).append((turn is not None, turn or 0, digest, told))
    paths = {c: tuple(t[3] for t in sorted(told)) for c, told in talks.items()}
    nodes = {p[:d] for p in paths.values() for d in range(len(p) + 1)}
    members = {n: [c for c, p in paths.items() if p[: len(n)] == n] for n in nodes}
    children = {n: [m for m in nodes if len(m) == len(n) + 1 and m[: len(n)] == n] for n in nodes}
    found = []
    for n in nodes:
        subtree = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(map(str, sorted(c for c in members[n] if paths[c] == n)))
        found.append(
            (
                min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]), len(children[n]),
                sum(not children[m] for m in subtree),
                sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in subtree if m),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return sorted(found, key=str)


def table(spark, turns):
    return spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, block int")


@pytest.mark.parametrize("stretch", [3, 4096])
def test_nodes_equal_those_built_turn_by_turn(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_trie, "STRETCH", stretch)
    pick = random.Random(7)
    turns = []
    for c in range(60):  # few different texts, so that many openings are shared; up to 21 turns, so three blocks
        turns += [(c, n, ("user", "assistant")[n % 2], pick.choice(["a", "é"]) if n % 5 == 4 else "same") for n in range(pick.choice([1, 4, 8, 9, 16, 21]))]
    turns += [(5 * c, 3, None, None) for c in range(4)] + [turns[0], turns[0]]  # repeated numbers and rows
    turns += [(70, None, "system", ""), (70, 0, "user", "a"), (70, -5, "user", "a"), (None, 0, "user", "lost"), (-3, 0, "user", "a")]
    found = prefix_trie.prefix_nodes(table(spark, turns), spark.createDataFrame([(1,), (80,), (81,), (None,)], "conv_id bigint"))
    assert sorted(map(tuple, found.collect()), key=str) == expected_nodes(turns, (1, 80, 81))


def test_empty_tables(spark):
    assert prefix_trie.prefix_nodes(table(spark, [])).collect() == []
