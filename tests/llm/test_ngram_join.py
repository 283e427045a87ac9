"""Similar texts by n-grams: against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from quarry.llm import ngram_join
from quarry.llm.common import stored
from quarry.llm.ngram_join import ngram_components


def plain_components(rows, words=3, percent=90):
    """Expected (key, size of the set, smallest key reachable) from every pair of texts."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            least[g] = min(key, least.get(g, key))
    return sorted(((key, len(s), least.get(g)) for (key, _), s, g in zip(rows, sets, group)), key=str)


def made_rows():
    """Made-up word salads with exact copies, copies at all distances around the limit, and a common passage."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    common = rng.choices(vocabulary, k=40)
    texts = ["", None, " \t ", "One", "one", "one two", "a b c", "A b C", "x y z"]
    for length in (9, 11, 12, 20, 30, 60, 150, 400):
        for _ in range(3):
            base = rng.choices(vocabulary, k=length)
            texts.append(" ".join(base))
            for _ in range(14):
                copy = list(base)
                for _ in range(rng.randint(0, 2 + length // 30)):
                    copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
                if rng.random() < 0.4:
                    copy = copy[:len(copy) - rng.randint(0, 1 + length // 12)]
                texts.append(" ".join(copy))
            texts.append(" ".join(common + rng.choices(vocabulary, k=length // 4)))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("leaders, block_ngrams, percent", [(4, 20_000_000, 90), (1, 700, 90), (1, 3000, 75)])
def test_components_equal_comparison_of_all_pairs(spark, leaders, block_ngrams, percent):
    rows = made_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = ngram_components(docs, leaders=leaders, block_ngrams=block_ngrams, percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == plain_components(rows, percent=percent)


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(7, text + " end"), (7, "another text"), (None, text), (5, "start " + text), (9, None), (9, ""), (None, "alone here"),
            (3, "x " * 50_000)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, set_id int, segment int")
    got = sorted(map(tuple, ngram_components(docs).collect()), key=str)
    assert got == sorted([(7, 59, 5), (7, 1, 7), (None, 58, 5), (5, 59, 5), (9, 0, 9), (9, 0, 9), (None, 1, None), (3, 1, 3)], key=str)
    assert ngram_components(docs.limit(0)).count() == 0


def test_whole_rows_that_are_repeated(spark):
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(4, text), (4, text), (None, text + " end"), (None, text + " end"), (2, "start " + text), (8, None), (8, None), (None, "")]
    got = ngram_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == plain_components(rows)


def test_groups_whose_possible_links_were_all_tried_are_not_compared_again(spark, monkeypatch):
    compared, compare = [], ngram_join._possible_links
    monkeypatch.setattr(ngram_join, "_possible_links", lambda *a: compared.append(a[-1]) or compare(*a))
    words = [f"t{i}" for i in range(300)]
    far = [" ".join(words[:200] + [f"{k}-{i}" for i in range(100)]) for k in range(6)]  # segments in common, but no links
    got = ngram_components(spark.createDataFrame(list(enumerate(far)), "doc_id long, text string"))
    assert sorted(r.component_id for r in got.collect()) == [*range(6)]
    assert compared == [True]


def test_few_pairs_are_compared_without_moving_all_sets(spark):
    sets = stored(spark.createDataFrame([(i, [[1, 2, 3], [i // 2]]) for i in range(8)], "node long, fragments array<array<long>>"), "sets")
    pairs = stored(spark.createDataFrame([(0, 1), (1, 2)], "a long, b long"), "pairs")
    linked = ngram_join._linked(pairs, sets, 90)
    assert re.search(r"BroadcastHashJoin \[node#\d+L\], \[node#\d+L\], LeftSemi", linked._jdf.queryExecution().executedPlan().toString())
    assert [tuple(r) for r in linked.collect()] == [(0, 1)]
