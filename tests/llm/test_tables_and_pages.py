"""Shards, neighbours, page texts, components and the pipeline on small rows made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import learned_partitions, main_text, sharding
from quarry.llm.graph import components
from quarry.llm.labelled_pages import LAYOUTS, labelled_pages


def test_shards_are_even_and_keep_links_together(spark):
    # One link holds a third of all rows, so it needs several shards; all others fit into one.
    rows = spark.range(0, 3001).select(F.col("id").alias("row"), F.when(F.col("id") % 3 == 0, F.lit("hot")).when(
        F.col("id") % 3 == 1, (F.col("id") / 12).cast("int").cast("string")).alias("link"))
    got = sharding.balanced_shards(rows, rows.where("link IS NOT NULL")).join(rows, "row").toPandas()
    sizes = got.groupby("shard").size()
    assert len(got) == 3001 and len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard").slot)
    small = got[got.link.notna() & (got.link != "hot")].groupby("link").shard.nunique()
    assert (small == 1).mean() > 0.8
    assert sharding.balanced_shards(rows.limit(0), rows.limit(0)).count() == 0


def test_rows_with_several_links_move_to_their_neighbours(spark):
    # 150 made-up circles of 20 rows; each row shares a link with each of four others of its circle.
    links = [(row, f"{circle}-{min(i, j)}-{max(i, j)}") for circle in range(150) for i in range(20) for step in (1, 2, 5, 7)
             for j in [(i + step) % 20] for row in (20 * circle + i, 20 * circle + j)]
    pairs = spark.createDataFrame(links, "row long, link string")
    rows = spark.range(0, 6000).withColumnRenamed("id", "row")

    def cut(rounds):
        got = sharding.balanced_shards(rows, pairs, rounds=rounds)
        sizes = [r["count"] for r in got.groupBy("shard").count().collect()]
        assert sum(sizes) == 6000 and len(sizes) == 16 and max(sizes) - min(sizes) <= 1
        return pairs.join(got, "row").groupBy("link").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()

    assert cut(sharding.ROUNDS) < 0.4 * cut(0)


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 16))
    vectors = centres[draw.integers(0, 20, 3000)] + 0.3 * draw.normal(size=(3000, 16))
    vectors[:500] = vectors[0]  # many equal vectors, so ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(3000, None), (3100, [0.0] * 16), (3200, [float("nan")] * 16), (3300, [None] * 16), (3400, [1.0]), (None, [1.0] * 16), (7, rows[7][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = learned_partitions.nearest_neighbours(table, F.col("id") % 100 == 0).toPandas()
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        own = got[got.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and np.allclose(own.score, distance[own.vec_id])
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(3000), distance))[:10]))
    assert set(got.query_id) == set(range(0, 3000, 100)) and hits >= 0.9 * 300
    assert learned_partitions.nearest_neighbours(table.limit(0), F.col("id") % 100 == 0).count() == 0


def test_nearest_vectors_equal_measuring_all_of_them():
    draw = np.random.default_rng(4)
    for count, scale in ((0, 1), (1, 1), (10, 1), (11, 1), (400, 1), (400, 1e-9), (400, 1e160)):
        vectors = draw.normal(size=(count, 16)) * scale
        vectors[count // 2:] = vectors[:count - count // 2]  # ties
        own = np.where(np.arange(count) % 3, np.arange(count), -1)
        found = list(learned_partitions.nearest(vectors, own, vectors, 10))
        assert len(found) == count
        for vector, skip, (near, score) in zip(vectors, own, found):
            with np.errstate(over="ignore"):
                distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
            distance[skip:skip + 1 if skip >= 0 else 0] = np.inf
            limit = np.sort(distance)[9] if count > 10 else np.inf
            assert list(near) == list(np.flatnonzero((distance <= limit) & (distance < np.inf))) and list(score) == list(distance[near])


def test_sampled_vectors_are_the_first_different_ones_by_their_ids_hash(spark):
    rows = [(i % 70, [float(i % 90), 1.0]) for i in range(300)] + [(5, [float(i), 2.0]) for i in range(60)]  # repeated rows and ids
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    ordered = table.distinct().orderBy(F.xxhash64("id"), "id", "vector").select("vector").collect()
    for sample in (1, 40, 1000):
        found = learned_partitions._sampled(table, sample)
        assert found.collect() == ordered[:sample]
    assert learned_partitions._sampled(table.limit(0), 5).count() == 0


def test_main_text_of_layouts_and_odd_pages(spark):
    chain = main_text.fit_chain([main_text.blocks(page) for page in labelled_pages(20)])
    other = [main_text.blocks(page) for page in labelled_pages(5, seed=99)]
    right = [a == b.main for page in other for a, b in zip(chain.label(page), page)]
    assert len(LAYOUTS) * 5 == len(other) and sum(right) / len(right) > 0.98
    body = "Words of an article that go on for a while, as they do. " * 3
    page = (f'<nav><a href="/">Menu</a></nav><article><h1>Title &amp; more</h1><p>{body}\n  <b>bold</b>&nbsp;end.<br><p>{body}'
            '<script>var x="<p>no</p>"</script></article><footer>&copy; us</footer>')
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<p", None)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(rows, chain).collect()}
    assert got[1] == "\n\n".join(["Title & more", body + "bold end.", body.strip()])
    assert got[2] == got[3] == ""


def test_components_of_paths_stars_and_rings(spark):
    draw, edges = random.Random(2), []
    for start, size in ((0, 60), (100, 40), (200, 2)):
        names = list(range(start, start + size))
        draw.shuffle(names)
        edges += list(zip(names, names[1:]))
    edges += [(300, i) for i in range(301, 340)] + [(5, 5), (1, 0), (1, 0)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: n // 100 * 100 for e in edges for n in e}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
        assert stage(spark, docs.limit(0), small_dir).count() == 0


def test_pipeline_tells_rows_apart_without_their_ids(spark, tmp_path):
    import corpus_pipeline

    # Texts made up for the test; ids are missing or repeated.
    copied, passage, clean = (" ".join(f"{w}{i}" for i in range(40)) for w in ("copy", "exam", "clean"))
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, copied), (4, copied), (4, clean), (None, copied), (3, None), (None, "see " + passage),
                                  (7, "see " + passage), (7, clean + " and more")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(4, copied), (4, clean), (3, None), (7, "see " + passage)], key=str)
    rest = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert len(rest) == 6 and not any(passage in (r.text or "") for r in rest)


def test_vectors_that_share_an_id_find_each_other(spark):
    rows = [(100, [1.0, 0.0]), (100, [1.0, 0.5]), (100, [1.0, 0.5]), (3, [1.0, 1.0]), (None, [1.0, 0.0])]
    found = learned_partitions.nearest_neighbours(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("id") % 100 == 0)
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found.collect() if r["rank"] == 1) == [
        (100, 1, 100, 0.0), (100, 1, 100, 0.0), (100, 1, 100, 0.5)]
    assert found.count() == 9


def test_broken_markup_takes_time_in_proportion():
    # Pages made up for the test, deliberately broken.
    pages = ["text " + "<a " * 300_000, "<div>x" * 20_000, "<p>a</p>" + "<" * 300_000 + "<!-- > --> b"]
    start = time.perf_counter()
    found = [main_text.blocks(page) for page in pages]
    assert time.perf_counter() - start < 20  # searching on from each tag would take hours
    assert [len(own) for own in found] == [1, 20_000, 2]
