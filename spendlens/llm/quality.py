"""Document quality by weak supervision.

Simple rules each vote for or against a document, or abstain. How far each rule can be trusted is
estimated from how the rules agree over the whole corpus, by expectation-maximisation on the
counts of vote patterns; no labels are needed. A document is kept if it is more likely good than
bad given its votes. Everything that touches text is a Spark SQL expression."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendlens.llm.tables import read_table, stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# The share of a rule's votes on good documents that is expected to be against them, unless the
# votes on groups of at least MIN_GROUP documents show another.
FALSE_ALARMS = 0.001
MIN_GROUP = 100

# For each rule its measure, and the values from which on it votes good and bad; in between, or
# where the measure is null, it abstains.
RULES = {
    "few_symbols": ("try_divide(n_symbols, n_words)", 0.05, 0.25),
    "few_capitals": ("try_divide(n_capitals, word_chars)", 0.12, 0.35),
    "few_repeated_words": ("try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    "few_repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.1, 0.4),
    "usual_word_length": ("abs(try_divide(word_chars, n_words) - 5.5)", 2.0, 4.5),
    "sentences": ("try_divide(n_stops, n_words)", 0.04, 0.005),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops")


def text_words(text: Column) -> Column:
    """Runs of characters other than space, tab, LF, VT, FF and CR."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def _removed(pattern: str) -> Column:
    return F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))


def measure_documents(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The carried columns and MEASURES, each over the whole text."""
    words, lines, windows, placed = (F.col(c) for c in ("_words", "_lines", "_windows", "_placed"))
    rows = docs.select(*carry, F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.select(
        *carry, "_text", text_words(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    rows = rows.withColumn("_windows", F.when(F.size(words) > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))))
    # Only a text that repeats a window has its windows sorted; equal ones are then neighbours.
    rows = rows.withColumn("_placed", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    same = lambda w, i: F.coalesce(w["hash"] == F.get(placed, i)["hash"], F.lit(False))
    starts = F.sort_array(F.transform(F.filter(placed, lambda w, i: same(w, i - 1) | same(w, i + 1)), lambda w: w["at"]))
    none = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(starts, none, lambda seen, at: F.struct(
        (seen["words"] + F.least(at - seen["last"], F.lit(WINDOW))).alias("words"), at.alias("last")), lambda seen: seen["words"])
    counts = {"n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
              "n_symbols": _removed(r"[#*$%&|<>]"), "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
              "n_repeat_words": F.coalesce(covered, F.lit(0)), "n_lines": F.size(lines),
              "n_capitals": _removed(r"\p{Lu}"), "n_stops": _removed(r"[.!?。！？]")}
    return rows.select(*carry, *[counts[m].cast("long").alias(m) for m in MEASURES])


def rule_vote(measure: str, good: float, bad: float) -> Column:
    """1 for good, -1 for bad, 0 to abstain."""
    value = F.expr(measure)
    for_good, against = (value <= good, value >= bad) if good < bad else (value >= good, value <= bad)
    return F.when(for_good, 1).when(against, -1).otherwise(0)


@dataclass
class VoteModel:
    """Good documents, and for each rule the kind of bad document that it objects to.

    `weights` has the share of good documents and then of each kind, `false_alarms` how often each
    rule votes against good documents, and `on_bad[k][i]` how often rule i votes against kind k."""

    weights: list[float]
    false_alarms: list[float]
    on_bad: list[list[float]]

    def shares(self, votes: Sequence[int]) -> list[float]:
        """The probabilities that a document with these votes is good, or of each kind. One that no
        rule votes against is good."""
        likely = lambda rates: math.prod(r if v < 0 else 1 - r for r, v in zip(rates, votes) if v)
        odds = [self.weights[0] * likely(self.false_alarms)]
        odds += [w * likely(rates) if v < 0 else 0.0 for w, rates, v in zip(self.weights[1:], self.on_bad, votes)]
        return [x / sum(odds) for x in odds]


def false_alarm_rates(patterns: Sequence[tuple[Sequence[int], int]], rules: int) -> list[float]:
    """How often each rule votes against good documents.

    A rule that is often wrong, such as one against symbols where many good documents hold tables,
    votes against about the same share of the documents that no other rule rejects and of those that
    each other rule rejects. What a rule rightly rejects is mostly of one kind and spread unevenly
    over these groups; its errors are then at most as frequent as expected."""
    rates = []
    for i in range(rules):
        groups = [[(v[i], n) for v, n in patterns if v[i] and min([0, *v[:i], *v[i + 1:]]) == 0]]
        groups += [[(v[i], n) for v, n in patterns if v[i] and v[k] < 0] for k in range(rules) if k != i]
        counts = [(sum(n for v, n in g if v < 0), sum(n for _, n in g)) for g in groups]
        told = [(against + 10 * FALSE_ALARMS) / (cast + 10) for against, cast in counts if cast >= MIN_GROUP]
        # Of two rules that are independent of each other either may be wrong; a third one tells.
        even = len(told) > 2 and max(told) <= 2 * min(told)
        rates.append(min(told) if even else min([FALSE_ALARMS, *told]))
    return rates


def fit_votes(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 200) -> VoteModel:
    """Fit by expectation-maximisation to vote patterns and their numbers of documents."""
    rules = len(patterns[0][0]) if patterns else len(RULES)
    model = VoteModel([0.8] + [0.2 / rules] * rules, false_alarm_rates(patterns, rules),
                      [[1.0 if i == k else 0.5 for i in range(rules)] for k in range(rules)])
    for _ in range(rounds if patterns else 0):
        weighed = [(votes, n, model.shares(votes)) for votes, n in patterns]
        sums = [sum(n * p[k] for _, n, p in weighed) + 1 for k in range(rules + 1)]
        old, model = model, VoteModel([x / sum(sums) for x in sums], model.false_alarms, [])
        for k in range(rules):
            cast = [[(v[i], n * p[k + 1]) for v, n, p in weighed if v[i]] for i in range(rules)]
            model.on_bad.append([1.0 if i == k else (sum(n for v, n in c if v < 0) + 0.5) / (sum(n for _, n in c) + 1)
                                 for i, c in enumerate(cast)])
        if max(abs(x - y) for x, y in zip(model.weights, old.weights)) < 1e-9:
            break
    return model


def score_documents(docs: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The carried columns, MEASURES, base_failed, quality (the probability of being good) and kept.

    A null or empty text has no words and fails. Repeated rows are scored alike. Carried columns
    that are named as a result column are replaced."""
    carry = [c for c in carry if c not in (*MEASURES, "base_failed", "quality", "kept", "votes")]
    votes = F.array(*[rule_vote(*rule) for rule in RULES.values()])
    rows = stored(measure_documents(docs, carry).withColumn("votes", votes), "quality-measures")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # At most three to the number of rules patterns reach the driver.
    patterns: list[Row] = rows.groupBy("votes").count().collect()
    model = fit_votes(sorted((tuple(r["votes"]), r["count"]) for r in patterns))
    # The probability for every possible pattern, found by reading its votes as digits to base 3.
    known = F.array(*[F.lit(model.shares(v)[0]) for v in itertools.product((-1, 0, 1), repeat=len(RULES))])
    place = F.aggregate("votes", F.lit(0), lambda digits, vote: digits * 3 + vote + 1)
    return (rows.withColumn("base_failed", failed).withColumn("quality", F.get(known, place))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("votes"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their columns as they were."""
    row = F.struct(*[docs[c] for c in docs.columns]).alias("_row")
    scored = score_documents(docs.select(row, docs["text"]), ["_row"])
    return scored.where("kept").select("_row.*")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, quality and verdict of every document."""
    scored = score_documents(read_table(spark, source_dir, "documents"), ["doc_id"])
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
