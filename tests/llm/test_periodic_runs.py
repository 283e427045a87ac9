"""Periodic stretches: against a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm.periodic_runs import find_runs, periodic_runs, run_digests, strongest_run


def plain_runs(ids, min_words=6, min_repeats=4):
    """Every maximal stretch of each period, without those that a smaller period explains."""
    found = {}
    for period in range(1, len(ids)):
        start = 0
        while start + period < len(ids):
            end = start
            while end + period < len(ids) and ids[end] == ids[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    rng = random.Random(5)
    for _ in range(1500):
        ids = [rng.randint(1, rng.choice((1, 2, 3, 9))) for _ in range(rng.randint(0, 14))]
        for _ in range(rng.randint(0, 3)):
            part = [rng.randint(1, 3) for _ in range(rng.randint(1, 5))]
            ids += part * rng.randint(1, 7) + part[:rng.randint(0, len(part))]
            if rng.random() < 0.3:
                ids = ids[-30:] * rng.randint(1, 5)
        yield ids


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_search_over_all_periods(limits):
    for ids in made_texts():
        dense = np.unique(np.array(ids, np.int64), return_inverse=True)[1] + 1
        assert find_runs(dense, *limits) == plain_runs(ids, *limits), ids


def test_long_unary_text_and_strongest():
    assert find_runs(np.ones(50_000, np.int64)) == [(0, 50_000, 1)]
    assert strongest_run([(9, 8, 2), (3, 12, 3), (3, 4, 1)]) == (3, 4, 1)
    assert strongest_run([]) is None


def test_texts_with_odd_rows(spark):
    rows = [(1, "so a b a b a b a b! end", 7), (1, "so a b a b a b a b! end", 7), (2, None, 1), (3, "", 1), (None, "x " * 9, 1),
            (4, "la la la la la\u00a0la", 1), (5, "é\té\né é\u000bé é z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r[0], [tuple(x) for x in r[1]], r[2] and tuple(r[2]), r[3]) for r in periodic_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [], None, "so a b a b a b a b! end"), (1, [], None, "so a b a b a b a b! end"), (2, [], None, ""), (3, [], None, ""),
        (None, [(0, 9, 1)], (0, 9, 1), "x"), (4, [], None, "la la la la la\u00a0la"), (5, [(0, 6, 1)], (0, 6, 1), "é z")], key=str)
    assert periodic_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    docs = spark.createDataFrame([(1, "q " + "a b " * 5 + "c"), (2, None)], "doc_id long, text string")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted(map(tuple, run_digests(docs).collect())) == [
        (1, 1, 1, 10, 2, 5000, sha("1,10,2\n"), sha("q a b c")), (2, 0, None, None, None, None, sha(""), sha(""))]
