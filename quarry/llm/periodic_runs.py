"""Find stretches of text that repeat themselves, and shorten each to one repetition.

A stretch of words with period q looks the same when moved by q words, so its
suffixes at p and p + q share a long prefix. The suffixes of a text are united
in classes by falling length of the prefix they share. When two classes meet,
positions that become neighbours in the joined class and lie no further apart
than the shared prefix is long mark a periodic stretch, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import slices

#: A run has at least so many words, and so many times its period.
MIN_WORDS, MIN_REPEATS = 6, 4

_SLICE_BYTES = 4 << 20
_RUN = "struct<start:long,length:long,period:long>"


def suffix_prefixes(ids: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in suffix order that share ``least`` words or more, and how many they share; longest first.

    ``ids`` numbers the words from 1. Ranks of stretches double in width until
    all are different; the shared prefix is then put together from these widths.
    """
    n, width, rank, levels = len(ids), 1, ids.astype(np.int32), []
    while True:
        padded = np.append(rank, np.zeros(width, np.int32))  # 0: past the end
        levels.append((width, padded[:n + 1]))
        keys = rank * np.int64(n + 1) + padded[width:]
        rank = np.unique(keys, return_inverse=True)[1].astype(np.int32) + 1
        width *= 2
        if rank.max() == n:
            break
    if width <= least:
        return (np.zeros(0, np.int64),) * 3
    order = np.argsort(rank)
    first, second, shared = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for width, ranks in reversed(levels):
        shared += width * (ranks[first + shared] == ranks[second + shared])
    longest = np.argsort(-shared, kind="stable")[:np.count_nonzero(shared >= least)]
    return first[longest], second[longest], shared[longest]


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by start and period.

    A run of period q can't be made longer at either end and has ``min_words``
    words and ``min_repeats`` (2 or more) periods at least.
    """
    if len(ids) < min_words:
        return []
    edges = suffix_prefixes(ids, -(-min_words * (min_repeats - 1) // min_repeats))
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    runs = []

    def root(p: int) -> int:
        while (above := parent.setdefault(p, p)) != p:
            parent[p] = p = parent[above]
        return p

    for a, b, shared in zip(*(side.tolist() for side in edges)):
        small, large = sorted((root(a), root(b)), key=lambda r: len(places.get(r, (r,))))
        joined, new = places.pop(large, [large]), places.pop(small, [small])
        parent[small], places[large] = large, joined
        for p in new:
            insort(joined, p)
        own = set(new)
        for p in new:
            at = bisect_left(joined, p)
            for q in joined[max(at - 1, 0):at + 2]:
                start, period = min(p, q), abs(p - q)
                if q not in own and period + shared >= max(min_words, min_repeats * period) and (
                        not start or ids[start - 1] != ids[start - 1 + period]):
                    runs.append((start, period + shared, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def strongest_run(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most repetitions; of equal ones the first, then that with the smaller period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one period of each run left, its words joined by one space."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)] if runs else words)


def periodic_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per row its key, all ``runs``, the ``strongest`` of them and the ``collapsed`` text.

    Words end at ASCII white space and are numbered from 0; upper and lower case
    differ. Null and empty texts have no runs (an empty array, and null for the
    strongest) and an empty collapsed text. Every row is taken by itself, so
    repeated rows give equal results and rows without a key keep theirs.
    """
    run_type = T._parse_datatype_string(_RUN)
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), T.StructField("runs", T.ArrayType(run_type)),
                           T.StructField("strongest", run_type), T.StructField("collapsed", T.StringType())])
    arrow_run = pa.struct([(name, pa.int64()) for name in run_type.names])

    def named(run: tuple[int, int, int] | None) -> dict[str, int] | None:
        return run and dict(zip(run_type.names, run))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            found, texts = [], []
            for value in batch.column("text").cast(pa.binary()).to_pylist():
                words, numbers = (value or b"").split(), {}
                ids = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
                found.append(find_runs(ids, min_words, min_repeats))
                texts.append(collapsed(words, found[-1]))
            yield pa.RecordBatch.from_arrays([
                batch.column("key"), pa.array([[*map(named, runs)] for runs in found], pa.list_(arrow_run)),
                pa.array([named(strongest_run(runs)) for runs in found], arrow_run),
                pa.array(texts, pa.binary()).cast(pa.string())], names=schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("key", key)


def run_digests(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One narrow row per text: its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("strongest")
    return periodic_runs(docs, key=key, text=text).select(
        key, F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
