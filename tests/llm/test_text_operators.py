"""Corpus operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontaminate, near_duplicates, personal_data, suffix_dedup, token_counts, toxicity

DOCS = "doc_id long, text string, key string, n long"


def made_up_words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def texts():
    base, passage = made_up_words(1, 300), made_up_words(2, 60)
    near = base.split(" ")
    near[150] = "changed"
    return [None, "", "  \n ", "one two", "One  TWO", base, base, " ".join(near), "x " + passage + " y", "zz " + passage + "\nend",
            "ab " * 400, made_up_words(3, 20000), "é" * 150 + " 　\u0085 naïve 🙂🙂 text\0with zero", "a  b   c \n\n d "]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # `key` and `n` clash with names that operators use inside.
    return spark.createDataFrame([(i, t, "k", 7) for i, t in enumerate(texts)], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_bpe_equals_the_rank_library_and_round_trips(docs, empty, texts, ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    encoded = byte_bpe.encode_documents(docs, ranks, offsets=True)
    rows = {r.doc_id: r for r in encoded.collect()}
    back = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode_documents(encoded, ranks).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == known.encode_ordinary(text or "")
        assert back[i] == (text or "").encode()
        if text:
            assert rows[i].token_starts[0] == 0 and rows[i].token_ends[-1] == len(text)
            assert all(a <= b for a, b in zip(rows[i].token_ends, rows[i].token_ends[1:]))
    assert byte_bpe.encoded_corpus(empty).count() == 0


def test_printable_characters_are_split_like_the_rank_library_does(ranks):
    import tiktoken

    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    characters = [chr(c) for c in [*range(0xD800), *range(0xE000, 0x110000)] if chr(c).isprintable() or c in byte_bpe.newer_characters()]
    texts = ["".join(f"a{c}b 1{c}!{c} {c}\n" for c in characters[i:i + 500]) for i in range(0, len(characters), 500)]
    encoder = byte_bpe.encoder_for(ranks)
    assert [ids.tolist() for ids in encoder.encode(texts)] == known.encode_ordinary_batch(texts)


def test_section_tokens_add_up_and_split_tokens_go_to_the_larger_share(docs, empty, ranks):
    import numpy as np

    totals = {r.doc_id: r.n for r in byte_bpe.encode_documents(docs, ranks).select("doc_id", F.size("token_ids").alias("n")).collect()}
    counted = token_counts.section_tokens(docs, ranks).groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()
    assert {r.doc_id: r.n for r in counted} == {i: n for i, n in totals.items() if n}
    assert token_counts.section_tokens(empty, ranks).count() == 0
    # Sections [0, 4) and [4, 9): of tokens 2-5, 3-5 and 10-12 the first has more in the first, the second ties, the third has none.
    got = token_counts.allocate(np.array([2, 3, 10]), np.array([5, 5, 12]), np.array([[0, 4], [4, 9]]))
    assert got.tolist() == [2, 0]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 300])
def test_benchmark_hits_equal_window_search(spark, empty, automaton_bytes):
    question, other = made_up_words(5, 25), made_up_words(6, 14)
    items = [(1, question), (1, question), (2, other), (3, "short item"), (4, "?!"), (5, None), (None, "nothing")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = question.split(" ")
    rows = [None, "", "a SHORT, item here", f"Über {question.upper()}!", " ".join(words[3:13]) + " gap " + " ".join(words[8:20]),
            " ".join(words[:9]), other + ". " + question]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, benchmark, automaton_bytes=automaton_bytes).collect()}

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for i, text in enumerate(rows):
        own, hit, found = split(text), set(), set()
        for item, content in items:
            w = split(content)
            for window in {tuple(w[j:j + 10]) for j in range(max(1, len(w) - 9))} if w and item else ():
                for j in range(len(own) - len(window) + 1):
                    if tuple(own[j:j + len(window)]) == window:
                        hit.update(range(j, j + len(window)))
                        found.add(str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(own), len(hit), sorted(found))
        assert sum(len(split(text[s.start:s.end])) for s in got[i].spans) == len(hit)
    assert decontaminate.benchmark_hits(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert decontaminate.benchmark_hits(empty, benchmark).count() == 0


@pytest.mark.parametrize("limits", [{}, {"largest_group": 0}, {"merge_suffixes": 2}])
def test_repeated_passages_equal_brute_force(docs, empty, texts, limits):
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for text in raw:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_passages(docs, **limits).collect()}
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for j in range(len(text) - 199):
            if seen[text[j:j + 200]] > 1:
                gone[j:j + 200] = b"\1" * 200
        assert bytes(got[i].kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert got[i].n_removed == sum(gone) and got[i].n_bytes == len(text)
    assert suffix_dedup.remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("block_shingles", [1_000_000, 900])
def test_near_duplicates_equal_all_pairs(spark, empty, texts, block_shingles):
    base, rows = made_up_words(9, 200).split(" "), list(texts)
    draw = random.Random(4)
    for changes in (1, 2, 3, 4, 5, 6, 7, 8, 9, 10) * 3:  # similarities on both sides of the limit
        copy = list(base)
        for place in draw.sample(range(200), changes):
            copy[place] = f"new{draw.random()}"
        rows.append(" ".join(copy))
    docs = spark.createDataFrame([*enumerate(rows), (5, rows[5]), (None, "no key")], "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(docs, block_shingles=block_shingles).collect()

    def shingles(text):
        words = (text or "").lower().replace("　", "_").replace("\u0085", "_").split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, component = [shingles(t) for t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    assert len(got) == len(rows) + 2
    for r in got:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), component[r.doc_id], component[r.doc_id] == r.doc_id)
    assert near_duplicates.near_duplicate_components(empty).count() == 0


def test_personal_data_equals_plain_matching_and_is_hidden(spark, empty):
    # Addresses and numbers made up for the test.
    rows = ["mail a.b@c-d.example or x@y.z_q@r.s now", "host 10.0.0.1, 999.1.1.1, 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, not 4111-1111-1111-1112",
            "call +49 (30) 1234-5678 or +12", "🙂 é a@b.c", "", None, "1" * 30000, "no data", "9 9", "a@b a@b.c"]
    rows += [f"{made_up_words(i, 5)} agent Zorblax writes from zorb@mail.example {made_up_words(i + 50, 5)}" for i in range(4)]
    rows += [made_up_words(i, 30) for i in range(100, 140)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("values", F.lit(1))
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i, text in enumerate(rows):
        want = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text or ""):
                digits = [int(d) for d in m[0] if d.isascii() and d.isdigit()]
                doubled = sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
                if {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                        "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                    want.append((kind, *m.span()))
        assert sorted((s.kind, s.start, s.end) for s in got[i] if s.kind != "term") == sorted(want), text
    named = {rows[i][s.start:s.end] for i in range(11, 15) for s in got[i] if s.kind == "term"}
    assert {"agent", "Zorblax", "writes", "from"} == named
    clean = {r.doc_id: r.text for r in personal_data.hide_personal_data(docs).collect()}
    assert "Zorblax" not in clean[11] and "zorb@" not in clean[11] and clean[4] == "🙂 é [EMAIL]"
    assert clean[6] is None and clean[8] == "no data"
    assert personal_data.find_personal_data(empty).count() == 0


def test_terms_disclose_a_value_of_a_single_text(spark):
    # Names and addresses made up for the test.
    rows = ["their agent Zorblax has the address 10.1.2.3 there"] + [f"their address there {made_up_words(i, 9)}" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.hide_personal_data(docs).collect()}
    assert clean[0] == "their [TERM] [TERM] has the address [IP] there" and clean[1] == rows[1]


def test_disclosing_terms_are_hidden_wherever_they_stand(spark):
    # Names and addresses made up for the test.
    far = "their word and " * 9
    rows = [f"Zorblax {far}has 10.1.2.3 and İ ZORBLAX", f"then zorblax, not Zorblaxes; {far}",
            f"Quibblewickington {'their and ' * 5}10.7.7.7"]  # the context ends within the name
    rows += [f"their word {made_up_words(i, 9)}" for i in range(600)]
    rows += [f"{made_up_words(i, 9)} and Zorblax: 10.1.2.3" for i in range(900, 903)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.hide_personal_data(docs).collect()}
    assert clean[0] == f"[TERM] {far}has [IP] and İ [TERM]" and clean[1] == f"then [TERM], not Zorblaxes; {far}"
    assert clean[2] == f"[TERM] {'their and ' * 5}[IP]" and clean[3] == rows[3]


def test_unrelated_texts_do_not_change_what_a_term_discloses(spark):
    # Names and addresses made up for the test.
    rows = [f"{made_up_words(i, 9)} agent Zorblax{'abcdefg'[i % 7]} has 10.1.2.{i % 7} there" for i in range(20)]

    def spans(others):
        docs = spark.createDataFrame(list(enumerate([*rows, *(f"x{i}y " * 30 for i in range(others))])), "doc_id long, text string")
        return {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect() if r.doc_id < 20}

    few = spans(30)
    assert any(s.kind == "term" for own in few.values() for s in own) and spans(3000) == few


def test_copies_do_not_change_what_a_term_discloses(spark):
    # Names and addresses made up for the test.
    rows = [f"{made_up_words(i, 3)} Zorblax has 10.1.2.3" for i in range(4)] + [made_up_words(i, 30) for i in range(100, 700)]

    def spans(copies):
        docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows) for _ in range(copies if i < 4 else 1)], "doc_id long, text string")
        return {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}

    once = spans(1)
    assert "Zorblax" in {rows[0][s.start:s.end] for s in once[0]} and spans(100) == once


def test_disclosure_counts_texts_that_share_an_id_once(spark):
    # Names and addresses made up for the test. One word only touches its address, but stands alone in another text.
    rows = [("a", "agent Zorblax has 10.1.2.3"), ("b", "x@y.example\u00f6\u00e4\u00fc\u00df"),
            ("c", "the agent"), ("d", "\u00f6\u00e4\u00fc\u00df alone")]
    texts = spark.createDataFrame(rows * 3, "text_id string, text string").withColumn("values", personal_data.protected_values(F.col("text")))
    found = {r.term: r.disclosure for r in personal_data.disclosing_terms(texts).collect()}
    assert found == {"zorblax": 0.5, "\u00f6\u00e4\u00fc\u00df": 0.5}


def test_toxicity_learns_words_from_documents_and_finds_their_sentences(spark, empty):
    # Invented words stand for insults.
    draw = random.Random(8)
    rows = []
    for i in range(900):
        sentences = [made_up_words(1000 * i + j, 8) for j in range(6)]
        if toxic := i % 5 == 0:
            sentences[draw.randrange(6)] += " " + draw.choice(["grumblor", "snarkwit"]) + " " + draw.choice(["grumblor", "snarkwit"])
        rows.append((i, ". ".join(sentences), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"))
    scored = toxicity.score_toxicity(docs, model).join(docs, "doc_id").where(toxicity.held_out("doc_id")).collect()
    right = sum((r.score >= toxicity.THRESHOLD) == bool(r.toxic) for r in scored)
    assert len(scored) > 200 and right / len(scored) > 0.97
    for r in scored:
        if r.score >= toxicity.THRESHOLD:
            worst = max(r.sentences, key=lambda s: s.score)
            assert re.search("grumblor|snarkwit", r.text[worst.start:worst.end])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "İ GRUMBLOR"), (None, "x")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    nothing = toxicity.train(empty, docs.drop("text"))
    assert toxicity.score_toxicity(odd, nothing).where("score >= 0.7").count() == 0


def test_length_alone_does_not_make_a_text_toxic():
    model = toxicity.SentenceModel(-7.0, {"snarkwit": 9.0, "kindly": -0.5})  # an invented word stands for an insult
    clean = "Plain words. They say kindly so. "
    assert model.score(clean * 20000)[0] == model.score(clean)[0] < 0.01
    assert model.score(clean * 20000 + "You snarkwit.")[0] > toxicity.THRESHOLD


def test_a_text_beyond_the_budget_leaves_the_others_to_train_on(spark):
    # Invented words stand for insults.
    rows = [(i, made_up_words(i, 8) + " snarkwit" * (i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    first = docs.where(~toxicity.held_out("doc_id")).orderBy(F.xxhash64("doc_id")).first().doc_id
    docs = docs.withColumn("text", F.when(F.col("doc_id") == first, F.repeat(F.lit("long "), 10000)).otherwise(F.col("text")))
    model = toxicity.train(docs.drop("toxic"), docs.drop("text"), most_characters=40_000)
    assert model.score("a snarkwit")[0] > toxicity.THRESHOLD > model.score("a b")[0]


def test_passages_shared_with_rows_without_key_go_from_all(spark):
    shared, other = made_up_words(1, 100), made_up_words(2, 100)
    rows = [(None, f"an {shared}"), (None, f"two {other}"), (3, f"three {shared} end"), (4, f"four {other} end"), (4, made_up_words(3, 100))]
    got = suffix_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted((r.doc_id or 0, len(r.kept)) for r in got)
    assert kept == [(0, 2), (0, 3), (3, 9), (4, 8), (4, len(rows[4][1]))]
