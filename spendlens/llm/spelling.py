"""Grouping of spelling variants: words of a corpus that are one edit apart.

The words are held in minimised acceptors: automata in which equal endings are one state. Composing
an acceptor with a transducer that makes exactly one edit, and with the acceptor again, accepts the
pairs of words that are one edit apart, and walking the composed automaton lists them without
comparing words pair by pair.

Tasks get parts of this automaton. An edit changes one window of a word and leaves what is before
and after it, so words meet under what surrounds the window: this leads to one initial state, from
which the words go on with their windows. Windows are halves of words at first. Where too many
letters meet, they are halved again, down to one letter, so no task has to hold a crowded part."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.tables import stored, text_slices

MIN_LETTERS = 7
MIN_COUNT = 2
# A word is taken for a variant of one that is so many times as frequent.
FORM_RATIO = 10
LETTERS = "A-Za-zÀ-ÿ"
# A window is halved where more letters than this meet, or where it is wider.
PART_LETTERS = 50_000
WINDOW_LETTERS = 64
# Words that a task counts before it passes the counts on, and states that it keeps.
TALLY_WORDS = 200_000
KEPT_STATES = 200_000


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """word and n, for all words of at least min_letters letters. A word is a run of letters without
    any before or after; A-Z count as a-z."""
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def rows(tally: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(tally.keys(), pa.string()), pa.array(tally.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally: Counter = Counter()
        for batch in text_slices(batches, "text"):
            for text in batch.column("text").cast(pa.large_binary()).drop_null().to_pylist():
                tally.update(pattern.findall(text.lower().decode()))  # bytes: only A-Z are lower-cased
            if len(tally) > TALLY_WORDS:
                yield rows(tally)
                tally.clear()
        yield rows(tally)

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptors:
    """Minimised acceptors of sets of equally long words, which share their states. A state is known
    by its arcs; state 0 has none and ends all words."""

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self._states: dict[tuple, int] = {(): 0}
        self._common: dict[tuple[int, int], list[str]] = {}

    def state(self, words: list[str]) -> int:
        """The initial state for sorted distinct words."""
        if not words[0]:
            return 0
        arcs = {}
        for letter, own in itertools.groupby(words, itemgetter(0)):
            arcs[letter] = self.state([w[1:] for w in own])
        known = self._states.setdefault(tuple(arcs.items()), len(self.arcs))
        if known == len(self.arcs):
            self.arcs.append(arcs)
        return known

    def common(self, p: int, q: int) -> list[str]:
        """The endings that both states accept."""
        if p == 0 or q == 0:
            return [""] if p == q else []
        if (found := self._common.get((p, q))) is None:
            found, ahead = [], self.arcs[q]
            for letter, state in self.arcs[p].items():
                if letter in ahead:
                    found += [letter + z for z in self.common(state, ahead[letter])]
            self._common[p, q] = found
        return found

    def replaced(self, p: int) -> list[tuple[str, str]]:
        """Pairs of words from p on that differ in one letter, each pair once."""
        found = []
        for letter, state in self.arcs[p].items():
            found += [(letter + x, letter + y) for x, y in self.replaced(state)]
        for (a, p1), (b, p2) in itertools.combinations(self.arcs[p].items(), 2):
            found += [(a + z, b + z) for z in self.common(p1, p2)]
        return found

    def inserted(self, p: int, q: int, at_end: bool) -> list[tuple[str, str]]:
        """Pairs of a word from p and one from q that has one letter more. Where several places for the
        letter give the same word, it counts as put at the last; at_end says whether that may be after
        the whole word."""
        found = []
        ahead = self.arcs[q]
        for letter, state in self.arcs[p].items():
            if letter in ahead:
                found += [(letter + x, letter + y) for x, y in self.inserted(state, ahead[letter], at_end)]
        for letter, state in ahead.items():
            found += [(z, letter + z) for z in self.common(p, state) if (z[0] != letter if z else at_end)]
        return found


def _windows(rows: DataFrame) -> DataFrame:
    """The rows (word, n, size, start, stop) with `around`, what is outside the window that starts and
    stops there in words of `size` letters, and `inside`, what is in it. Words with one letter more
    have that in the window."""
    after = F.col("size") - F.col("stop")
    return rows.withColumns({
        "around": F.concat_ws(" ", "size", "start", "stop", F.expr("left(word, start)"), F.expr("right(word, size - stop)")),
        "inside": F.substr("word", F.col("start") + 1, F.length("word") - F.col("start") - after)})


def _halved(rows: DataFrame) -> DataFrame:
    middle = F.floor((F.col("start") + F.col("stop")) / 2).cast("int")
    halves = F.array(F.struct(F.col("start"), middle.alias("stop")), F.struct(middle.alias("start"), F.col("stop")))
    return _windows(rows.withColumn("half", F.explode(halves)).select("word", "n", "size", "half.start", "half.stop"))


def near_words(words: DataFrame, part_letters: int = PART_LETTERS) -> DataFrame:
    """word, near and near_n, for all pairs of the words (word, n) that are one edit apart, both ways."""
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    whole = words.where("word != ''").select("word", "n", sizes).select("*", F.lit(0).alias("start"), F.col("size").alias("stop"))
    rows, ready = _halved(whole), []
    while True:
        rows = stored(rows, "word-windows")
        met = rows.groupBy("around").agg(F.count("*").alias("words"), F.sum(F.length("inside")).alias("letters"),
                                         F.max(F.col("stop") - F.col("start")).alias("width"))
        crowded = stored(met.where((F.col("words") > 1) & (F.col("width") > 1) & (
            (F.col("letters") > part_letters) | (F.col("width") > WINDOW_LETTERS))).select("around"), "crowded-windows")
        if crowded.isEmpty():
            break
        ready.append(rows.join(crowded, "around", "left_anti"))
        rows = _halved(rows.join(crowded, "around", "left_semi"))
    for part in ready:
        rows = rows.unionByName(part)

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acceptors, found = Acceptors(), []
        met = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for _, own in itertools.groupby(met, itemgetter(0)):
            own = list(own)
            if len(own) == 1:
                continue
            known = {inside: (word, n) for _, inside, word, n, _, _ in own}
            width, at_end = own[0][4:]
            short, long = ([x for x in known if len(x) == size] for size in (width, width + 1))
            if not short:
                continue
            p = acceptors.state(short)
            pairs = acceptors.replaced(p) + (acceptors.inserted(p, acceptors.state(long), at_end) if long else [])
            for x, y in pairs:
                (a, n), (b, m) = known[x], known[y]
                found += [(a, b, m), (b, a, n)]
            if len(acceptors.arcs) > KEPT_STATES:
                acceptors = Acceptors()
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])

    return (rows.select("around", "inside", "word", "n", (F.col("stop") - F.col("start")).alias("width"),
                        (F.col("stop") == F.col("size")).alias("at_end"))
            .repartition("around").sortWithinPartitions("around", "inside")
            .mapInArrow(compose, "word string, near string, near_n long"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """word and root, the last word that forms (word, form) lead to. As a form is always more frequent
    by FORM_RATIO, chains are short, and each round halves them."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        linked = stored(roots.join(further, "root", "left"), "word-roots")
        roots = linked.select("word", F.coalesce("further", "root").alias("root"))
        if linked.where("further is not null").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n, for all words of at least min_letters letters that occur
    at least min_count times.

    n_near counts the words one edit away. form is the most frequent of these, the first in code-point
    order if several are, and null unless it is `ratio` times as frequent as the word itself; root is
    where forms lead in the end. Null texts have no words; all columns but the text are ignored."""
    words = stored(count_words(docs, min_letters).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.order")
    is_form = form_n >= ratio * F.col("n")
    rows = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, form_n).alias("form_n")), "word-forms")
    return rows.join(follow_forms(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
