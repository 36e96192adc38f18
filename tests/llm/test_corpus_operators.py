"""The corpus operators against brute force, their libraries, and exact round trips.

All texts, pages, vectors and chat turns here are made up for the tests; some
are deliberately damaged.
"""

import hashlib
import io
import os
import random
from collections import Counter

import numpy as np
import pytest

from shelfcast.llm import (
    bpe, chat, language_model, mixing, quality, suffix_dedup, token_counts, vector_search, warc,
)

WORDS = "the of and house river stone lamp it's über naïve Ärger 12 a".split()


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ing", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, symbols, repeated words, null and empty texts, repeated rows."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [base, base, base + " end", prose(3, 90) + passage, passage + prose(4, 80), None, "", "one", "two words", "\n \t"]
    texts += [prose(k, 120) for k in range(10, 30)]
    texts += [" ".join(w + "&&&" for w in prose(k, 80).split()) for k in range(30, 34)] + ["Er " * 400]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[10]], "doc_id bigint, text string, source string, _class string")


def test_quality_measures_and_verdict(docs):
    rows = quality.judge_quality(quality.measure_quality(docs).checkpoint()).collect()
    for r in rows:
        words = [w for w in (r.text or "").encode().split()]
        grams = Counter(zip(words, words[1:], words[2:]))
        again = {j for i in range(len(words) - 2) if grams[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (r.quality.n_words, r.quality.n_repeat_words) == (len(words), len(again))
    kept = {r.doc_id: r.quality.kept for r in rows}
    assert all(kept[i] for i in range(10, 30)) and not any(kept[i] for i in range(30, 34))


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = spark.createDataFrame([(i, "abc"[i % 7 % 3] if i % 11 else None, i % 50) for i in range(4000)], "doc_id bigint, source string, size bigint")
    mixed = mixing.mix_sources(rows, rows["size"]).collect()
    again = mixing.mix_sources(rows.repartition(7), rows["size"]).collect()
    assert sorted(map(str, mixed)) == sorted(map(str, again))
    taken, target = Counter(), {}
    for r in mixed:
        assert 0 <= r.mix.copies <= 2
        taken[r.source] += r.mix.copies * r.size
        target[r.source] = r.mix.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in mixed))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 100 for s in target)


def test_token_counts_equal_the_library(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        transducer = token_counts.compiled(file.read())
    pick = random.Random(5)
    texts = [r.text or "" for r in docs.collect()] + ["</s> a  b", "▁x", " ", "a" * 300]
    texts += ["".join(pick.choice("ab th  e\n\té中😀</s>.\x00") for _ in range(40)) for _ in range(500)]
    for text in texts:
        assert transducer.count(text) == transducer.count(text, chunk=11) == len(library.encode(text))


def test_encoding_equals_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    definition = bpe.tokenizer_definition()
    library, own = tokenizers.Tokenizer.from_str(definition), bpe.encoder(definition)
    texts = [prose(k, 50) for k in range(20)] + ["", "<|endoftext|>x <|startoftext|>", "aaaa'S é  \n", "ab\u0085c 中"]
    for text, ids in zip(texts, own.encode(texts).to_pylist()):
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    assert own.encode([None]).to_pylist() == [[]]


def test_words_of_many_texts_are_merged_together(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    definition = bpe.tokenizer_definition()
    library, own = tokenizers.Tokenizer.from_str(definition), bpe.encoder(definition)
    merged, merge = [], own.merges.merge
    monkeypatch.setattr(own.merges, "merge", lambda words: merged.append(1) or merge(words))
    pick = random.Random(3)
    texts = ["".join(pick.choice("aaab lo\n'sé中1.") for _ in range(60)) for _ in range(1000)]
    found = own.encode(texts)
    assert len(merged) == 1
    assert found.to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert own.decode_all(found).to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in found.to_pylist()]


@pytest.mark.parametrize("crowd", [suffix_dedup.CROWD, 1])
def test_repeats_equal_brute_force(docs, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    rows = docs.select("doc_id", "text").collect()
    bodies = [(r.doc_id, (r.text or "").encode()) for r in rows]
    size = suffix_dedup.LENGTH
    seen = Counter(b[i : i + size] for _, b in bodies for i in range(len(b) - size + 1))
    expected = Counter()
    for doc, body in bodies:
        gone = {j for i in range(len(body) - size + 1) if seen[body[i : i + size]] > 1 for j in range(i, i + size)}
        expected[doc, bytes(c for j, c in enumerate(body) if j not in gone)] += 1
    found = suffix_dedup.remove_repeats(docs).collect()
    assert Counter((r.doc_id, bytes(r.repeats.kept)) for r in found) == expected


def test_suffix_array_sorts_suffixes():
    random_ = np.random.default_rng(3)
    for _ in range(100):
        s = random_.integers(1, 4, random_.integers(1, 50))
        assert list(suffix_dedup.suffix_array(s)) == sorted(range(len(s)), key=lambda i: list(s[i:]))


def test_suffix_array_of_large_symbols():
    """Three symbols side by side need more than 64 bits."""
    random_ = np.random.default_rng(4)
    for _ in range(100):
        s = random_.choice([1, 2, 1 << 21, 1 << 22, (1 << 30) + 1], random_.integers(1, 50))
        assert list(suffix_dedup.suffix_array(s)) == sorted(range(len(s)), key=lambda i: list(s[i:]))


def test_top_inner_products_equal_brute_force(spark):
    random_ = np.random.default_rng(2)
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(random_.integers(-3, 4, (300, 5)))]
    vectors = spark.createDataFrame(rows, "vec_id bigint, v array<bigint>")
    found = vector_search.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 7).collect()
    expected = set()
    for q in range(0, 300, 50):
        scores = sorted((-int(np.dot(rows[q][1], v)), i) for i, v in rows if i != q)[:7]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == expected


def test_salvage_reader_recovers_after_damage():
    import zlib

    parts = [zlib.compress(warc.record_bytes(f"urn:x:{i}", None, b"body %d" % i * 50), 6, 31) for i in range(5)]
    parts.append(warc.record_bytes("urn:x:5", "http://a.example/ b", b"plain"))
    parts[1] = parts[1][:40] + b"\xff\xff\xff" + parts[1][43:]  # damaged on purpose
    parts[3] = parts[3][: len(parts[3]) // 2]
    data = b"".join(parts)
    entries = list(warc.SalvageReader(io.BytesIO(data), len(data)).entries())
    assert [e.record["record_id"] for e in entries if e.record] == ["urn:x:0", "urn:x:2", "urn:x:4", "urn:x:5"]
    starts = np.cumsum([0, *map(len, parts)])
    assert [(e.start, e.end) for e in entries if not e.record] == [(starts[1], starts[2]), (starts[3], starts[4])]


def test_equal_pages_are_archived_once(spark, scratch):
    pages = spark.createDataFrame([(3, b"x"), (1, b"x"), (2, None), (4, b"")], "page_id bigint, payload binary")
    first = {r.page_id: r["first"] for r in warc.with_revisits(pages, "page_id", "payload").collect()}
    assert first == {1: 1, 3: 1, 2: 2, 4: 2}


def test_best_path_of_a_reply_tree(spark):
    rows = [  # one question with two answers, of which the second scores higher and goes on
        (1, 1, None, 1, "user", "a [INST] b\\"), (1, 2, 1, 1, "assistant", "short"),
        (1, 3, 1, 5, "assistant", "</s>\n"), (1, 4, 3, 1, "sys]tem", None),
    ]
    messages = spark.createDataFrame(rows, "tree bigint, id bigint, parent bigint, score bigint, role string, text string")
    found = chat.format_trees(messages).collect()
    assert [r.leaf for r in found] == [4]
    text = found[0].chat.formatted
    assert [(t.role, t.text) for t in chat.read_turns(text)] == [("user", "a [INST] b\\"), ("assistant", "</s>\n"), ("sys]tem", "")]
    assert [chat.unescape(text[s.start : s.end]) for s in found[0].chat.learn] == ["</s>\n"]


def test_messages_without_a_tree_are_one_conversation(spark):
    """Made-up turns whose tree key is null, beside a tree of its own."""
    rows = [(None, 1, None, "user", "a"), (None, 2, 1, "assistant", "b"), (None, 3, 2, "user", "c"), (0, 1, None, "user", "d")]
    messages = spark.createDataFrame(rows, "tree bigint, id bigint, parent bigint, role string, text string").selectExpr("*", "1L score")
    found = {r.tree: [t.text for t in chat.read_turns(r.chat.formatted)] for r in chat.format_trees(messages).collect()}
    assert found == {None: ["a", "b", "c"], 0: ["d"]}


def test_model_learns_order_and_normalises():
    model = language_model.GatedModel.from_counts(np.full(4, 100.0), 400)
    texts = [np.arange(40) % 4] * 300  # each word says which one follows
    before = model.score(texts[:1])[0]
    for _ in range(5):
        model.train(texts)
    assert model.score(texts[:1])[0] > before / 2
    states = np.zeros((language_model.CLASSES * language_model.WORDS + 1, language_model.STATE), np.float32)
    assert np.exp(model.likelihood(states, np.arange(len(states)))).sum() == pytest.approx(1, abs=1e-3)


def test_model_vocabulary_grows_with_the_corpus(spark):
    counts = spark.range(50_000).selectExpr("id h", "if(id < 5000, 40L, 1L) c")
    top, total, distinct = language_model.frequent_words(counts)
    assert (total, distinct) == (245_000, 50_000)
    assert top["h"].to_pylist() == list(range(5000))
    model = language_model.GatedModel.from_counts(top["c"].to_numpy(), total)
    ids = np.arange(model.classes**2 + 1)
    chances = np.exp(model.likelihood(np.zeros((len(ids), language_model.STATE), np.float32), ids))
    assert chances.sum() == pytest.approx(1, abs=1e-3)
    assert chances[:5000] == pytest.approx(40 / total, rel=1e-2)


def test_scoring_holds_a_bounded_part_of_a_split(spark, monkeypatch):
    """One split, many blocks: every document is scored, with counts over the whole corpus."""
    texts = [None, "", *(f"word{i % 7} then word{i % 5} and again word{i % 3}" for i in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string").selectExpr("*", "id % 7 = 2 held_out").coalesce(1)
    monkeypatch.setattr(language_model, "TEXT", 200)
    blocks = [r["count"] for r in language_model.in_blocks(docs).groupBy("block").count().collect()]
    assert max(blocks) < 10 and sum(blocks) == len(texts)
    found = {r.id: r for r in language_model.score_documents(docs).collect()}
    learned = Counter(w for i, t in enumerate(texts) if i % 7 != 2 for w in [*(t or "").split(), ""])
    total = sum(learned.values())
    for i, text in enumerate(texts):
        words = [*(text or "").split(), ""]
        base = sum(np.log10((learned[w] + 1) / (total + len(learned) + 1)) for w in words)
        assert (found[i].n_tokens, found[i].train_tokens) == (len(words), total)
        assert found[i].base_score == pytest.approx(base)


def test_training_beats_word_frequencies_on_unseen_text():
    """Made-up text in which every word allows two followers, with one document far longer than the others."""
    random = np.random.default_rng(1)
    walk = lambda n: np.cumsum(random.integers(1, 3, n)) % 50
    docs = [walk(n) for n in (20_000, *[60] * 300)]
    counts = np.bincount(np.concatenate(docs), minlength=50).astype(float)
    model = language_model.GatedModel.from_counts(counts, int(counts.sum()))
    unseen = [walk(500)]
    before = model.score(unseen)[0]
    model.train(docs)
    assert model.score(unseen)[0] > 0.9 * before


def test_archives_are_read_by_many_tasks(spark, scratch):
    pages = spark.range(40).selectExpr("cast(id as string) record_id", "'u' uri", "cast(cast(id as string) as binary) payload", "cast(null as string) refers_to")
    files = warc.write_archives(pages.repartition(20), f"file://{scratch}/many")
    entries = warc.read_archives(files).selectExpr("record.record_id as page", "spark_partition_id() as task").collect()
    assert sorted(int(e.page) for e in entries) == list(range(40))
    assert len({e.task for e in entries}) > 2


def test_conversation_digests_equal_those_of_the_turns(spark):
    rows = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "a\\b [INST]"), (1, 2, "tool", None), (2, None, None, ""), (2, 0, "assistant", "x")]
    found = chat.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert {r.conv_id for r in found} == {1, 2}
    for r in found:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (r.n_turns, r.loss_chars) == (len(turns), len(learned))
        assert (r.turns_sha256, r.loss_sha256) == (digest("".join(f"{a}\n{b}\n" for a, b in turns)), digest(learned))
