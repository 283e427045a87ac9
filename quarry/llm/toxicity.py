"""Toxicity from document labels alone, by multiple-instance learning.

Only whole documents are labelled. Each sentence gets a logistic score from its
words, and a document is toxic unless every sentence is clean (noisy-or):
``P = 1 - prod(1 - p)``. Fitting that document probability to the labels
teaches the word weights, and the same sentence scores then show where the
offending passages are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import table

#: Labelled documents that a model is fitted on at most; taken by the hash of their ids.
TRAINING_DOCUMENTS = 6000
#: Characters of text those documents may have in all.
TRAINING_CHARACTERS = 40_000_000
THRESHOLD = 0.7

#: Stems of this many letters count as features beside whole words.
STEM_LETTERS = range(3, 9)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
_KNOWN_WORDS = 100_000
_SCORED = pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))])


def word_features(word: str) -> list[str]:
    """The word itself, and each shorter stem marked with a star."""
    return [word, *[word[:n] + "*" for n in STEM_LETTERS if n < len(word)]]


class SentenceModel:
    """Feature weights, and the score that a sentence without any starts from."""

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights
        self._known: dict[str, float | None] = {}

    def __reduce__(self):
        return SentenceModel, (self.bias, self.weights)

    def _weight(self, words: list[str]) -> float | None:
        """The sum of the words' weights; None if none of them has any."""
        known = self._known
        if len(known) > _KNOWN_WORDS:
            known.clear()
        for word in set(words).difference(known):
            own = [self.weights[f] for f in word_features(word) if f in self.weights]
            known[word] = sum(own) if own else None
        own = [w for w in map(known.__getitem__, words) if w is not None]
        return sum(own) if own else None

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The chance that any sentence is toxic, and start, end and score of those with weighted words.

        Sentences whose words don't speak for toxicity count as one, so that length alone never adds up.
        """
        text = text or ""
        lower = text.lower()
        if len(lower) != len(text):  # a few capitals grow when lowered; keep places right
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        found, silence, quiet = [], 0.0, False
        for m in _SENTENCE.finditer(lower):
            weight = self._weight(_WORD.findall(m[0]))
            if weight is not None:
                found.append((m.start(), m.end(), p := float(1 / (1 + np.exp(-self.bias - weight)))))
            if weight is None or weight <= 0:
                quiet = True
            else:
                silence += np.log1p(-min(p, 1 - 1e-12))
        if quiet or not found:  # once, however many there are: length is no sign
            silence -= np.logaddexp(0, self.bias)
        return float(-np.expm1(silence)), found


def _telling(texts: Iterable[str], y: np.ndarray, least: int, most: int) -> list[str]:
    """The features that more toxic than clean texts hold, most telling first."""
    toxic, clean = Counter(), Counter()
    for label, text in sorted(zip(-y, texts)):  # toxic texts first: of the others, only what these hold counts
        features = {f for w in set(_WORD.findall(text.lower())) for f in word_features(w)}
        if label:
            toxic.update(features)
        else:
            clean.update(features & toxic.keys())
    share = y.mean()

    def gain(feature: str) -> float:
        n, k = toxic[feature] + clean[feature], toxic[feature]
        return n * (k / n * np.log(k / n / share) + (0 if k == n else (1 - k / n) * np.log((1 - k / n) / (1 - share))))

    kept = [f for f, k in toxic.items() if k >= least and k > 2 * share * (k + clean[f])]
    return sorted(kept, key=lambda f: (-gain(f), f.endswith("*"), f))[:most]


def fit_sentence_model(texts: list[str], labels: list[int], *, least_documents: int = 3, most_features: int = 3000,
                       sparsity: float = 1.0, steps: int = 300) -> SentenceModel:
    """Fit weights so that the noisy-or over sentences agrees with the labels.

    Equal texts count once. Features of fewer than ``least_documents`` toxic
    texts take no part, nor any beyond the ``most_features`` most telling ones.
    ``sparsity`` penalises each weight's size, so that only words that many
    toxic documents share keep one. Without both labels no word has a weight.
    """
    pairs = dict(sorted(zip(texts, labels)))
    y = np.array(list(pairs.values()), float)
    if not len(y) or y.min() == y.max():
        return SentenceModel(2.0 if len(y) and y[0] else -12.0, {})
    number = {f: i for i, f in enumerate(_telling(pairs, y, least_documents, most_features))}
    cells, of_doc = [], []
    for i, text in enumerate(pairs):
        for sentence in _SENTENCE.findall(text.lower()) or [""]:
            features = Counter(f for w in _WORD.findall(sentence) for f in word_features(w) if f in number)
            cells.extend((len(of_doc), number[f], n) for f, n in features.items())
            of_doc.append(i)
    rows, columns, times = np.array(cells, np.int64).reshape(-1, 3).T
    count = len(of_doc)

    weights, scale = np.zeros(len(number)), np.full(len(number), 1e-3)
    bias, bias_scale = -np.log(count / y.sum()) - 1, 1e-3
    balance = np.sqrt(len(y) / y.sum() - 1)  # between equal weight for texts and for labels
    for _ in range(steps):
        z = bias + np.bincount(rows, times * weights[columns], count)
        silence = np.bincount(of_doc, np.logaddexp(0, z), len(y))  # minus the log of the chance that all are clean
        slope = np.where(y == 1, -balance / np.maximum(np.expm1(np.minimum(silence, 50)), 1e-9), 1.0)[of_doc] / (1 + np.exp(-z))
        gradient = np.bincount(columns, times * slope[rows], len(number))
        scale += gradient ** 2
        rate = 0.5 / np.sqrt(scale)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
        bias_scale += slope.sum() ** 2
        bias -= 0.5 * slope.sum() / np.sqrt(bias_scale)
    return SentenceModel(float(bias), {f: float(weights[i]) for f, i in number.items() if weights[i]})


def held_out(key: str) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic",
          most_documents: int = TRAINING_DOCUMENTS, most_characters: int = TRAINING_CHARACTERS) -> SentenceModel:
    """Fit a model on labelled documents that aren't held out.

    At most ``most_documents`` take part, chosen by the hash of their ids. In that
    order whole texts fill up ``most_characters``; one that no longer fits is
    left out, and those after it still take part.
    Rows without text, id or label take no part.
    """
    marked = labels.select(F.col(key), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    chosen = (marked.where(F.col(key).isNotNull() & ~held_out(key)).dropDuplicates([key])
              .withColumn("place", F.xxhash64(key)).orderBy("place", key).limit(most_documents))
    rows = (docs.select(F.col(key), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), key)  # at most most_documents small rows
            .withColumn("n", F.length("text")).repartition(8, "place"))
    sizes = rows.groupBy("place").agg(F.sum("n").alias("n")).toPandas().sort_values("place")  # most_documents at most
    taken, left = [], most_characters
    for place, n in zip(sizes.place.tolist(), sizes.n.tolist()):
        if n <= left:
            taken.append((place,))
            left -= n
    fitting = F.broadcast(docs.sparkSession.createDataFrame(taken, "place long"))
    sample = rows.join(fitting, "place").select("text", "label").toPandas()
    return fit_sentence_model(list(sample.text), list(sample.label))


def toxicity_of(text: Column, model: SentenceModel, spark: SparkSession, *, least_sentence: float = 0.1) -> Column:
    """The ``score`` of a text and its offending ``sentences``, as one struct."""
    shared = spark.sparkContext.broadcast(model)  # a few thousand weights at most

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def scored(texts: pa.Array) -> pa.Array:
        own = (shared.value.score(text.as_py()) for text in texts)
        return pa.array([{"score": score, "sentences": [
            {"start": a, "end": b, "score": p} for a, b, p in found if p >= least_sentence]} for score, found in own], _SCORED)

    return scored(text)


def score_toxicity(docs: DataFrame, model: SentenceModel, *, key: str = "doc_id", text: str = "text",
                   least_sentence: float = 0.1) -> DataFrame:
    """The key, ``score`` and offending ``sentences`` of every row.

    ``score`` is the chance that any sentence is toxic; null and empty texts
    have that of one sentence without words. ``sentences`` holds start and end
    characters and the score of each sentence of at least ``least_sentence``.
    """
    scored = toxicity_of(F.col(text), model, docs.sparkSession, least_sentence=least_sentence)
    return docs.select(F.col(key), scored.alias("scored")).select(key, "scored.score", "scored.sentences")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has seen none of the held-out ones."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs, table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
