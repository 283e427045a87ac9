"""Spelling variants: against a comparison of all words that could be near."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.spelling_variants import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_letters=7, min_count=2, dominance=10):
    """The expected rows, from every pair of words that are equal once each lacks a letter or none."""
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    lacking = {w: {w, *(w[:i] + w[i + 1:] for i in range(len(w)))} for w in words if len(w) < 100}
    alike = defaultdict(set)
    for w, forms in lacking.items():
        for form in forms:
            alike[form].add(w)
    near = {w: [v for v in set().union(*(alike[x] for x in lacking[w])) if one_edit(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: best[w] if best[w] and words[best[w]] >= dominance * n else None for w, n in words.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items())


@pytest.mark.parametrize("state_words", [50_000, 3])
def test_variants_equal_plain_comparison(spark, state_words):
    rng = random.Random(11)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 10))) for _ in range(60)] + ["aaaaaaaa", "abababab"]
    words = []
    for stem in stems:
        for _ in range(6):
            i, word = rng.randrange(len(stem)), stem
            kind = rng.randrange(4)
            word = [stem, stem[:i] + stem[i + 1:], stem[:i] + rng.choice("abc") + stem[i:], stem[:i] + "c" + stem[i + 1:]][kind]
            words += [word] * rng.choice((1, 2, 3, 25, 300))
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)]
    got = sorted(map(tuple, spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"),
                                              state_words=state_words).collect()), key=str)
    assert got == sorted(plain_variants(texts), key=str)
    assert any(row[1] for row in got) and any(row[1] and row[1] != row[2] for row in got)


def test_odd_texts(spark):
    long = "ab" * 6000
    shorter = long[:5000] + long[5001:]
    rows = [(None, 1), ("", 1), ("Example exampleÉxample", 2), ("EXAMPLE, examplé", 3), ("examplé", 3), ("examplé", 3), ("examplé", 3),
            (long, 1), (long, 1), (shorter, 1), (shorter, 1)]
    docs = spark.createDataFrame(rows, "text string, n int")
    got = sorted(map(tuple, spelling_variants(docs, dominance=2).collect()), key=str)
    assert got == sorted([("example", "examplé", "examplé", 2, 1, 4), ("examplé", None, "examplé", 4, 1, None),
                          (long, None, long, 2, 1, None), (shorter, None, shorter, 2, 1, None)], key=str)
    assert spelling_variants(docs.limit(0)).count() == 0
