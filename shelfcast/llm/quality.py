"""Document quality by weak supervision.

Each rule looks at one measurement of a document and votes "good" (1), "bad"
(-1) or abstains (0).  Expectation maximisation over the vote patterns of the
whole corpus estimates how often each rule is right, without labels.  A
document is kept by its posterior probability of being good, so one rule that
misfires does not remove it.

Everything is built-in column functions.  Votes are counted per pattern (three
values per rule, so at most ``3 ** rules`` rows whatever the corpus size), and
each round of the estimation is one aggregate over those counts.

Defined results: a null or empty text measures 0 everywhere and fails the
length floor; repeated rows are judged alike; an empty table gives an empty
result; other columns pass through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.text import columns_of, free_prefix, read_table, set_aside, words_of

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\f\r"
GRAM = 3  # words in the windows that count as repeated


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality`` of long counts taken over the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word equal to an earlier line),
    ``n_repeat_words`` (words in three-word windows that occur again),
    ``n_lines`` (lines with a word), ``n_marks`` (``!`` and ``?``) and
    ``n_capitals`` (letters in runs of capitals).

    To find repeated windows, a window's hash and position share one number
    (the position in the bits below ``span``), so equal windows become
    neighbours in a sort of primitive values, without comparing all pairs.
    """
    p = free_prefix(docs)
    body, words, lines, span, order = (f"{p}{name}" for name in ("body", "words", "lines", "span", "order"))
    step = docs.select(*columns_of(docs), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(body))
    step = step.select(
        "*",
        words_of(F.col(body)).alias(words),
        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "").alias(lines),
    )
    n = F.size(words)
    step = step.withColumn(span, F.pow(F.lit(2.0), F.ceil(F.log2(n + F.lit(2)))).cast("long"))
    hashed = F.transform(
        F.slice(words, 1, F.greatest(n - (GRAM - 1), F.lit(0))),
        lambda word, i: F.shiftright(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)), 2)
        .bitwiseAND(-F.col(span))
        .bitwiseOR(i),
    )
    step = step.withColumn(order, F.sort_array(hashed))
    again = F.filter(
        order,
        lambda x, i: (F.get(order, i + 1) - x < F.col(span)) | (x - F.get(order, i - 1) < F.col(span)),
    )
    positions = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.col(span) - 1)))
    covered = F.aggregate(
        positions,
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, at: F.struct(
            (at + GRAM).alias("end"), (seen["n"] + at + GRAM - F.greatest(seen["end"], at)).alias("n")
        ),
        lambda seen: seen["n"],
    )

    def without(characters: str) -> Column:
        rest = F.col(body)
        for c in characters:
            rest = F.replace(rest, F.lit(c), F.lit(""))
        return rest

    measured = {
        "n_words": n,
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(body) - F.length(without(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": covered,
        "n_lines": F.size(lines),
        "n_marks": F.length(body) - F.length(without("!?")),
        "n_capitals": F.length(body) - F.length(F.regexp_replace(body, "\\p{Lu}{4,}", "")),
    }
    return step.select(*columns_of(docs), F.struct(*[c.cast("long").alias(k) for k, c in measured.items()]).alias("quality"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")


def _share(part: str, whole: str) -> Column:
    """``part`` over ``whole`` of the measurements, 0 where there is nothing to measure."""
    return F.coalesce(F.try_divide(F.col(f"quality.{part}"), F.col(f"quality.{whole}")), F.lit(0.0))


def quality_rules() -> dict[str, Column]:
    """One vote column per rule over the ``quality`` struct."""
    n = F.col("quality.n_words")
    word_length = _share("word_chars", "n_words")
    dup_lines = _share("n_dup_lines", "n_lines")
    return {
        "length": _vote(n < 50, n >= 100),
        "word_length": _vote((word_length < 2.5) | (word_length > 12), word_length.between(3.5, 9)),
        "symbol_words": _vote(_share("n_symbols", "n_words") > 0.1, _share("n_symbols", "n_words") < 0.02),
        "symbol_chars": _vote(_share("n_symbols", "word_chars") > 0.015, _share("n_symbols", "word_chars") < 0.004),
        "same_lines": _vote((dup_lines > 0.3) & (F.col("quality.n_dup_lines") > 3), dup_lines < 0.1),
        "same_windows": _vote(_share("n_repeat_words", "n_words") > 0.3, _share("n_repeat_words", "n_words") < 0.1),
        "mostly_same": _vote(_share("n_repeat_words", "n_words") > 0.6, _share("n_repeat_words", "n_words") < 0.3),
        "marks": _vote(_share("n_marks", "n_words") > 0.15, _share("n_marks", "n_words") < 0.05),
        "capitals": _vote(_share("n_capitals", "word_chars") > 0.15, _share("n_capitals", "word_chars") < 0.05),
    }


VOTES = (-1, 0, 1)


def _posterior(model: dict, votes: dict[str, Column]) -> Column:
    """Probability of a good document given its votes, under the estimated rates."""
    odds = F.lit(math.log(model["good"] / (1 - model["good"])))
    for rule, column in votes.items():
        weight = {v: math.log(model[rule, 1, v] / model[rule, 0, v]) for v in VOTES}
        odds = odds + F.when(column == -1, weight[-1]).when(column == 1, weight[1]).otherwise(weight[0])
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def estimate_rules(
    patterns: DataFrame, rules: list[str], rounds: int = 30, tolerance: float = 1e-3, false_alarms: float = 0.02, pass_rate: float = 0.5
) -> dict:
    """Expectation maximisation over ``patterns`` (one vote column per rule and ``_rows``).

    Returns the share of good documents under ``"good"`` and, under
    ``(rule, class, vote)``, how often a rule casts a vote on good (1) and bad
    (0) documents.  Bad documents come in kinds, and most rules see nothing wrong
    with the other kinds.  Two bounds keep one frequent kind from claiming the
    bad class for itself: a rule calls at most ``false_alarms`` of the good
    documents bad, and at least ``pass_rate`` of the bad ones good.
    """
    model: dict = {"good": 0.8}
    for rule in rules:
        model |= {(rule, 1, -1): 0.01, (rule, 1, 0): 0.1, (rule, 1, 1): 0.89}
        model |= {(rule, 0, -1): 0.3, (rule, 0, 0): 0.2, (rule, 0, 1): 0.5}
    for _ in range(rounds):
        good = _posterior(model, {r: F.col(r) for r in rules})
        part = {1: good * F.col("_rows"), 0: (1 - good) * F.col("_rows")}
        sums = {(r, y, v): F.sum(F.when(F.col(r) == v, part[y]).otherwise(0.0)) for r in rules for y in part for v in VOTES}
        row = patterns.agg(F.sum(part[1]), F.sum(part[0]), *sums.values()).first()
        if row[0] is None:
            break
        total = {1: row[0], 0: row[1]}
        new = {"good": min(0.99, max(0.01, total[1] / (total[0] + total[1])))}
        for (r, y, v), seen in zip(sums, row[2:]):
            new[r, y, v] = (seen + 1) / (total[y] + len(VOTES))
        for r in rules:
            excess = max(0.0, new[r, 1, -1] - false_alarms)
            new[r, 1, -1] -= excess
            new[r, 1, 1] += excess
            if new[r, 0, 1] < pass_rate:
                rest = (1 - pass_rate) / (1 - new[r, 0, 1])
                new |= {(r, 0, 1): pass_rate, (r, 0, 0): new[r, 0, 0] * rest, (r, 0, -1): new[r, 0, -1] * rest}
        moved = max(abs(new[k] - model[k]) for k in new)
        model = new
        if moved < tolerance:
            break
    return model


def judge_quality(measured: DataFrame, minimum: float = 0.5) -> DataFrame:
    """Rows of ``measure_quality`` with ``posterior`` and ``kept`` added to their ``quality`` struct."""
    rules = quality_rules()
    patterns = measured.select(*[c.alias(r) for r, c in rules.items()]).groupBy(*rules).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    model = estimate_rules(patterns, list(rules))
    posterior = _posterior(model, rules)
    return measured.withColumn(
        "quality", F.col("quality").withField("posterior", posterior).withField("kept", posterior >= minimum)
    )


def base_failed(min_words: int = 50, repeat_percent: int = 50) -> Column:
    """Documents too short to judge, or mostly made of repeated windows."""
    q = F.col("quality")
    return (q["n_words"] < min_words) | (100 * q["n_repeat_words"] > repeat_percent * q["n_words"])


def kept_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are long enough, not mostly repetition, and probably good."""
    docs, restored = set_aside(docs, "text")
    measured = measure_quality(docs).checkpoint()  # measured once, for the estimation and for the decision
    return judge_quality(measured).filter(F.col("quality.kept") & ~base_failed()).select(*restored)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and the keep decision for every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    measured = measure_quality(docs).select("doc_id", "quality").checkpoint()
    q = F.col("quality")
    return judge_quality(measured).select(
        "doc_id",
        *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed().alias("base_failed"),
        (~base_failed() & q["kept"]).alias("kept"),
        q["posterior"].alias("posterior"),
    )
