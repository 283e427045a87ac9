"""Find passages of benchmark items in documents with one automaton.

Texts are reduced to lower-case words. Every run of ten consecutive words of
an item is a pattern; one Aho-Corasick automaton holds them all, and each
document is scanned once. Hits are mapped back to the original characters.
"""

from __future__ import annotations

import functools
import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import slices, table

WINDOW = 10
#: Text of benchmark items that one automaton takes; more items make more automata.
AUTOMATON_BYTES = 2 << 20
_SLICE_BYTES = 8 << 20

#: A-Z become a-z; digits, a-z and every byte beyond ASCII stay; all else separates words.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                    for b in range(256))

RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"


def normalised(text: bytes | None) -> bytes:
    """The words of UTF-8 text with one space between, before and after them; empty without words."""
    words = (text or b"").translate(_WORD_BYTES).split()
    return b" %s " % b" ".join(words) if words else b""


def windows(text: bytes | None, width: int = WINDOW) -> set[bytes]:
    """Each run of ``width`` words; all words of a shorter text; none without words."""
    words = normalised(text).split()
    return {b" %s " % b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@functools.lru_cache(maxsize=2)
def _automaton(items: bytes, width: int):
    """Built once in each worker process. A pattern carries its word count and its items."""
    import ahocorasick

    owners = defaultdict(list)
    for item, text in pickle.loads(items):
        for window in windows(text.encode(), width):
            owners[window].append(item)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        automaton.add_word(window.decode("latin-1"), (window.count(b" ") - 1, ids))
    automaton.make_automaton()
    return automaton


def _scan(text: bytes | None, automaton) -> tuple[int, np.ndarray | None, set[str]]:
    """Word count, which words are hit (None without any), and the items found."""
    words = normalised(text)
    count = words.count(b" ") - 1 if words else 0
    found = list(automaton.iter(words.decode("latin-1"))) if count and len(automaton) else []
    if not found:
        return count, None, set()
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    ends = np.searchsorted(spaces, [end for end, _ in found])
    change = np.zeros(count + 1, np.int64)
    np.add.at(change, ends, -1)
    np.add.at(change, ends - [n for _, (n, _) in found], 1)
    return count, np.cumsum(change)[:-1] > 0, {item for _, (_, ids) in found for item in ids}


def _spans(raw: bytes, hit: np.ndarray) -> list[dict]:
    """Characters of the original text from the first to the last word of each run of hit words."""
    inside = np.frombuffer(b" " + raw.translate(_WORD_BYTES) + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    characters = np.cumsum(np.append((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80, True)) - 1
    runs = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
    return [{"start": int(characters[edges[2 * a]]), "end": int(characters[edges[2 * b - 1]])}
            for a, b in zip(runs[::2], runs[1::2])]


def _scanned(docs: DataFrame, items: list[tuple[str, str]], width: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(pickle.dumps(items))  # at most AUTOMATON_BYTES of text
    result = T.StructType.fromDDL(RESULT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        automaton, arrow = _automaton(shared.value, width), to_arrow_schema(result)
        for batch in slices(batches, "text", _SLICE_BYTES):
            rows = []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                count, hit, found = _scan(text, automaton)
                rows.append((count, 0 if hit is None else int(hit.sum()), sorted(found),
                             [] if hit is None else _spans(text, hit)))
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(c, field.type) for c, field in zip(columns, arrow)]],
                names=["key", *result.names])

    schema = T.StructType([docs.schema["key"], *result.fields])
    return docs.select("key", "text").mapInArrow(run, schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", width: int = WINDOW,
                   automaton_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Per document its word count, hit words, found items and their characters.

    Returns the key, ``n_words``, ``n_hit``, ``items`` (sorted texts of their
    ids) and ``spans`` (start and end characters of hit runs). Null texts have
    no words. Repeated items count once; an item without an id or words is
    never found. An empty benchmark leaves every document clean. Benchmarks of
    more than ``automaton_bytes`` are cut into groups of items: each group scans
    the documents once, and the groups' spans are merged per document.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("item_text")
                             ).where("item IS NOT NULL AND item_text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    groups = 1 + size // automaton_bytes
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    if groups == 1:
        return _scanned(docs, [tuple(r) for r in items.collect()], width).withColumnRenamed("key", key)
    return _grouped(docs, items, groups, width).withColumnRenamed("key", key)


def _grouped(docs: DataFrame, items: DataFrame, groups: int, width: int) -> DataFrame:
    """One scan for each group of items. A row's place in the batch order isn't stable, so rows meet by key and text."""
    docs = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    distinct = docs.dropDuplicates(["digest"]).select(F.col("digest").alias("key"), "text")
    scans = [_scanned(distinct, [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(groups)) == g).collect()],
                      width) for g in range(groups)]
    found = functools.reduce(DataFrame.union, scans).groupBy("key").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    words = F.udf(_words_inside, "long")
    merged = F.aggregate("spans", F.array().cast("array<struct<start:int,end:int>>"), lambda done, span: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(done, F.lit(-1))["end"], span["end"]).alias("end"))))
        ).otherwise(F.concat(done, F.array(span))))
    return (docs.join(found.withColumnRenamed("key", "digest").withColumn("spans", merged), "digest")
            .select("key", "n_words", F.when(F.size("spans") == 0, F.lit(0)).otherwise(words("text", "spans"))
                    .cast("long").alias("n_hit"), "items", "spans"))


def _words_inside(text: str | None, spans) -> int:
    return sum(normalised(text[s["start"]:s["end"]].encode()).count(b" ") - 1 for s in spans or [])


def documents_with_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and items of the benchmark that it repeats."""
    return benchmark_hits(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
