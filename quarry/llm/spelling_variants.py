"""Group the spellings of a word by composing its vocabulary with a one-edit transducer.

The minimised acceptor of a vocabulary, composed with a transducer that makes
exactly one edit and with the acceptor again, accepts the pairs of words that
differ by one code point. The states that its paths reach after half a word
deal these pairs out: a pair has either its first half or its second half in
common, and all words that pass through one such state are composed in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import stored

#: Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS, MIN_COUNT = 7, 2
#: How many times as frequent as a variant its form is, at least; more than 1, so that no form is its own.
DOMINANCE = 10
#: Words of one state that a task composes. The words of larger states meet by what follows their edit.
STATE_WORDS = 50_000

_PAIRS = "a string, b string, a_n long, b_n long"


class Vocabulary:
    """Minimised acceptors that have their states in common: equal endings lead to the same state."""

    def __init__(self) -> None:
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self._known: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: dict[str, int]) -> int:
        state = self._known.setdefault((final, *arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.final.append(final)
            self.arcs.append(arcs)
        return state

    def add(self, words: list[str]) -> int:
        """The initial state for sorted different ``words``. A state is settled once no further word can change it."""
        path, before = [(False, {})], ""
        for word in [*words, None]:
            same = 0
            if word is not None:
                while same < min(len(before), len(word)) and before[same] == word[same]:
                    same += 1
            while len(path) > same + 1:
                state = self._state(*path.pop())
                path[-1][1][before[len(path) - 1]] = state
            if word is not None:
                path += [(False, {}) for _ in word[same:]]
                path[-1], before = (True, path[-1][1]), word
        return self._state(*path.pop())

    def endings(self, one: int, other: int) -> Iterator[str]:
        """What both states accept."""
        todo = [(one, other, "")]
        while todo:
            one, other, read = todo.pop()
            if self.final[one] and self.final[other]:
                yield read
            there = self.arcs[other]
            todo += [(to, there[letter], read + letter) for letter, to in self.arcs[one].items() if letter in there]

    def replaced(self, start: int) -> Iterator[tuple[str, str]]:
        """Accepted pairs in which the edit replaces a letter."""
        todo = [(start, "")]
        while todo:
            state, read = todo.pop()
            for (a, one), (b, other) in combinations(self.arcs[state].items(), 2):
                for end in self.endings(one, other):
                    yield read + a + end, read + b + end
            todo += [(to, read + letter) for letter, to in self.arcs[state].items()]

    def inserted(self, start: int, longer: int) -> Iterator[tuple[str, str]]:
        """Accepted pairs in which the edit adds a letter to the first word; it comes last among equal letters."""
        todo = [(start, longer, "")]
        while todo:
            one, other, read = todo.pop()
            for letter, to in self.arcs[other].items():
                for end in self.endings(one, to):
                    if not end.startswith(letter):
                        yield read + end, read + letter + end
                if letter in self.arcs[one]:
                    todo.append((self.arcs[one][letter], to, read + letter))


def near_in_state(words: list[str], letters: int, backwards: bool) -> Iterator[tuple[str, str]]:
    """Near pairs among words that share their first ``letters // 2`` letters, or, ``backwards``, all after these.

    Words have ``letters`` letters or one more; one of each pair has ``letters``.
    Backwards, pairs that share their first letters too are left to that state.
    """
    half = letters // 2
    vocabulary = Vocabulary()
    if not backwards:
        start, longer = (vocabulary.add(sorted(w[half:] for w in words if len(w) == n)) for n in (letters, letters + 1))
        shared = words[0][:half]
        for found in (vocabulary.replaced(start), vocabulary.inserted(start, longer)):
            yield from ((shared + a, shared + b) for a, b in found)
        return
    shared = words[0][half - letters:]
    start, longer = (vocabulary.add(sorted(w[:half - letters][::-1] for w in words if len(w) == n)) for n in (letters, letters + 1))
    for found in (vocabulary.replaced(start), vocabulary.inserted(start, longer)):
        for a, b in found:
            a, b = a[::-1] + shared, b[::-1] + shared
            if a[:half] != b[:half]:
                yield a, b


def _composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            letters, backwards, words, counts = (batch.column(c)[row].as_py() for c in ("letters", "backwards", "words", "counts"))
            n = dict(zip(words, counts))
            pairs = list(near_in_state(words, letters, backwards))
            if pairs:
                yield pa.RecordBatch.from_arrays([
                    pa.array([a for a, _ in pairs], pa.string()), pa.array([b for _, b in pairs], pa.string()),
                    pa.array([n[a] for a, _ in pairs], pa.int64()), pa.array([n[b] for _, b in pairs], pa.int64())],
                    names=["a", "b", "a_n", "b_n"])


def _equal_after_edit(members: DataFrame) -> DataFrame:
    """The near pairs of states with very many words: both words are equal but for the edited place."""
    half = F.expr("letters div 2")
    longer = F.length("word") > F.col("letters")
    first = F.when(F.col("backwards"), 1).otherwise(half + 1)
    last = F.length("word") - F.when(F.col("backwards"), F.col("letters") - half).otherwise(0)
    rest = F.transform(F.sequence(first, last), lambda i: F.struct(
        F.when(longer, 0).otherwise(i).alias("place"),
        F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word"))).alias("rest")))
    whole = F.array(F.struct(F.lit(0).alias("place"), F.col("word").alias("rest")))
    cut = members.select("letters", "backwards", "word", "n", longer.alias("longer"), F.explode(
        F.when(longer, rest).otherwise(F.concat(whole, rest))).alias("cut")).select("*", "cut.*").drop("cut")
    on = ["letters", "backwards", "place", "rest"]
    other = cut.select(*on, F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("longer").alias("b_longer"))
    return (cut.where("NOT longer").join(other, on).where("b_longer OR word < b")
            .where(~F.col("backwards") | (F.substring("word", F.lit(1), half) != F.substring("b", F.lit(1), half)))
            .select(F.col("word").alias("a"), "b", F.col("n").alias("a_n"), "b_n").distinct())


def near_words(words: DataFrame, *, min_letters: int = MIN_LETTERS, state_words: int = STATE_WORDS) -> DataFrame:
    """All pairs ``a``, ``b`` of ``words`` (word, n) that one inserted, deleted or replaced code point tells apart, once each.

    Words are different and have ``min_letters`` (2 or more) letters at least. ``a_n`` and ``b_n`` are their ``n``.
    """
    length, half = F.length("word"), F.expr("letters div 2")
    dealt = words.withColumn("letters", F.explode(F.array(length, length - 1))).where(F.col("letters") >= min_letters).withColumn(
        "backwards", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("shared", F.when(
            F.col("backwards"), F.substring("word", length - F.col("letters") + half + 1, length)).otherwise(
            F.substring("word", F.lit(1), half)))
    state = ["letters", "backwards", "shared"]
    sizes = stored(dealt.groupBy(state).agg(F.count("*").alias("size")).where(f"size > {state_words}"), "large-word-states")
    small = dealt.join(F.broadcast(sizes), state, "left_anti") if not sizes.isEmpty() else dealt
    member = F.collect_list(F.struct("word", "n"))
    pairs = small.groupBy(state).agg(member.alias("m")).where(F.size("m") > 1).select(
        "letters", "backwards", F.col("m.word").alias("words"), F.col("m.n").alias("counts")).mapInArrow(_composed, _PAIRS)
    return pairs if sizes.isEmpty() else pairs.union(_equal_after_edit(dealt.join(F.broadcast(sizes), state, "left_semi")))


def word_counts(docs: DataFrame, *, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """How often (``n``) each ``word`` of ``min_letters`` or more occurs in all texts; only A-Z are put in lower case."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("word"))
    lowered = F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .groupBy(lowered.alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _roots(forms: DataFrame) -> DataFrame:
    """Each ``word`` that has a form, and the ``root`` at the end of its chain. Chains are short, as counts grow along them."""
    chains = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "word-roots")
    while not chains.where("moved").isEmpty():
        further = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        chains = stored(chains.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
    return chains.drop("moved")


def spelling_variants(docs: DataFrame, *, text: str = "text", min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE, state_words: int = STATE_WORDS) -> DataFrame:
    """Every word of the texts with the more usual spelling that it varies, if there is one.

    Returns ``word``, ``form`` (of the near words ``dominance`` times as frequent the most frequent one,
    ties to the smallest), ``root`` (the form's form and so on to the last, or
    the word itself), ``n`` (occurrences), ``n_near`` (words one edit away) and
    ``form_n``. Null and empty texts have no words; repeated rows count.
    """
    words = stored(word_counts(docs, text=text, min_letters=min_letters, min_count=min_count), "vocabulary")

    def side(word: str, near: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.struct((-F.col(f"{near}_n")).alias("n"), F.col(near).alias("form")).alias("near"))

    near = near_words(words, min_letters=min_letters, state_words=state_words).select(
        F.inline(F.array(side("a", "b"), side("b", "a")))).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min("near").alias("best"))
    usual = -F.col("best.n") >= dominance * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, -F.col("best.n")).alias("form_n")), "spelling-forms")
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
