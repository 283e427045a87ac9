"""Remove long passages that occur more than once anywhere in a corpus.

A passage is any string of 200 bytes. Sorting every suffix of a corpus would
find them all but move the corpus many times over. Instead, windows are filed
under their least gram: passages that occur once are ruled out by counting, and
runs of windows that occur as a whole several times are settled by their
digests. The suffixes that remain are sorted, exchanged as front-coded runs and
merged by trees that never compare a known prefix again.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import suffix_runs
from quarry.llm.common import slices, stored, table
from quarry.llm.suffix_runs import WINDOW, Suffix

#: Suffixes that one task merges, about; and how many of one gram it may get.
MERGE_SUFFIXES, LARGEST_GROUP = 50_000, 20_000
_SLICE_BYTES = 4 << 20
_RUN = "first int, count int, anchor int, gram long, content long"


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Texts under a ``key`` of their own for each row, stored so that it never changes, with the given one beside it."""
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.col(key).alias("given"),
                              F.coalesce(F.col(text), F.lit("")).alias("text")), "numbered-texts")


def _runs(texts: DataFrame) -> DataFrame:
    schema = T.StructType([texts.schema["key"], *T.StructType.fromDDL(_RUN)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            found = suffix_runs.anchored_runs(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(found.text)),
                 *[pa.array(c.astype(np.int32)) for c in (found.first, found.count, found.anchor)],
                 *[pa.array(c.view(np.int64)) for c in (found.gram, found.content)]], names=schema.names)

    return texts.mapInArrow(run, schema)


def _packed(texts: DataFrame) -> DataFrame:
    """Texts compressed for the way through a shuffle."""
    schema = T.StructType([texts.schema["key"], texts.schema["given"], T.StructField("packed", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("given"), pa.array(
                [pack(t) for t in batch.column("text").cast(pa.binary()).to_pylist()], pa.binary())], names=schema.names)

    return texts.mapInArrow(run, schema)


def _sorted_runs(chosen: DataFrame, parts: int) -> DataFrame:
    """Front-coded sorted runs of the chosen suffixes, one for each batch and part of the merge."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack, pack = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor().compress
        for batch in batches:
            by_part = defaultdict(list)
            for row in batch.to_pylist():
                text = unpack(row["packed"])
                for r in row["runs"]:
                    at = r["first"] + r["anchor"]
                    by_part[r["gram"] % parts].append(Suffix(
                        text[at:r["first"] + r["count"] + WINDOW - 1], text[r["first"]:at][::-1], r["count"],
                        np.array([r["gram"], r["content"]]).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(by_part), pa.int32()),
                 pa.array([pack(pickle.dumps(suffix_runs.front_coded(s))) for s in by_part.values()], pa.binary())],
                names=["part", "run"])

    return chosen.mapInArrow(run, "part int, run binary")


def _merged(runs: DataFrame) -> DataFrame:
    """Which windows of each run (by gram and content) occur in another one too."""

    def run(group: pa.Table) -> pa.Table:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        heads = [pickle.loads(unpack(r)) for r in group.column("run").to_pylist()]
        found = list(suffix_runs.repeated_windows(suffix_runs.merged(heads)))
        owners = np.frombuffer(b"".join(owner for owner, _, _ in found), np.int64).reshape(-1, 2)
        return pa.table({"gram": owners[:, 0], "content": owners[:, 1],
                         "start": pa.array([s for _, s, _ in found], pa.int32()),
                         "end": pa.array([e for _, _, e in found], pa.int32())})

    return runs.groupBy("part").applyInArrow(run, "gram long, content long, start int, end int")


def _counted(chosen: DataFrame) -> DataFrame:
    """The same for groups too large to merge in one task: their windows are counted by digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                text = unpack(row["packed"])
                for r in row["runs"]:
                    digests = suffix_runs.window_digests(text[r["first"]:r["first"] + r["count"] + WINDOW - 1])
                    size = len(digests)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, r["gram"])), pa.array(np.full(size, r["content"])),
                         pa.array(np.arange(size, dtype=np.int32)), pa.array(digests.view(np.int64))],
                        names=["gram", "content", "start", "digest"])

    windows = chosen.mapInArrow(run, "gram long, content long, start int, digest long")
    again = windows.groupBy("gram", "digest").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return windows.join(again, ["gram", "digest"]).select("gram", "content", "start", (F.col("start") + 1).alias("end"))


def _without(rows: DataFrame) -> DataFrame:
    """Count and cut the removed bytes of each text."""
    kind = "n_bytes long, n_removed long, spans array<struct<start:int,end:int>>, kept binary"
    schema = T.StructType([rows.schema["key"], *T.StructType.fromDDL(kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, "packed", _SLICE_BYTES):
            columns: list[list] = [[], [], [], []]
            for packed, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("packed", "starts", "ends"))):
                text, spans, kept, at = unpack(packed), [], [], 0
                for start, end in sorted(zip(starts or [], ends or [])):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], end)
                    else:
                        spans.append({"start": start, "end": end})
                for span in spans:
                    kept.append(text[at:span["start"]])
                    at = span["end"]
                kept.append(text[at:])
                for column, value in zip(columns, (
                        len(text), sum(s["end"] - s["start"] for s in spans), spans, b"".join(kept))):
                    column.append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(columns[3], pa.binary())], names=schema.names)

    return rows.mapInArrow(run, schema)


def remove_repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                             merge_suffixes: int = MERGE_SUFFIXES, largest_group: int = LARGEST_GROUP) -> DataFrame:
    """Cut every byte that lies in a 200-byte string which starts anywhere else too.

    Returns for every row its key, ``n_bytes``, ``n_removed``, ``spans`` (first
    byte and end of each removed run) and ``kept``, the bytes that are left; a
    cut can fall inside a character. All copies of a passage go, the first
    included, and overlapping copies within one text count. Null texts are
    empty. Every row is a text of its own, also where keys repeat or are null.
    """
    texts = _texts(docs, key, text)
    runs = _runs(texts)
    grams = runs.groupBy("gram").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed"))
    again = stored(runs.join(grams.where("n > 1").drop("n"), "gram"), "repeated-grams")

    distinct = stored(again.where("mixed").groupBy("gram", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "count", "anchor")).alias("at")), "distinct-runs")
    sizes = distinct.groupBy("gram").agg(F.count("*").alias("members"))
    large = sizes.where(F.col("members") > largest_group).select("gram")
    packed = _packed(texts)

    def with_texts(members: DataFrame) -> DataFrame:
        own = members.select("at.*", "gram", "content").groupBy("key").agg(
            F.collect_list(F.struct("first", "count", "anchor", "gram", "content")).alias("runs"))
        return packed.join(own, "key").select("packed", "runs")

    parts = 1 + distinct.count() // merge_suffixes
    found = _merged(_sorted_runs(with_texts(distinct.join(large, "gram", "left_anti")), parts))
    if not large.isEmpty():
        found = found.union(_counted(stored(with_texts(distinct.join(large, "gram")), "large-groups")))
    found = stored(found, "repeated-windows")

    whole = again.where("NOT mixed").select("key", "first", F.lit(0).alias("start"), F.col("count").alias("end"))
    copied = again.where("mixed").join(distinct.where("copies > 1").select("gram", "content"), ["gram", "content"]).select(
        "key", "first", F.lit(0).alias("start"), F.col("count").alias("end"))
    partial = again.where("mixed").join(found, ["gram", "content"]).select("key", "first", "start", "end")
    cuts = whole.union(copied).union(partial).groupBy("key").agg(
        F.collect_list(F.col("first") + F.col("start")).alias("starts"),
        F.collect_list(F.col("first") + F.col("end") + (WINDOW - 1)).alias("ends"))
    return _without(packed.join(cuts, "key", "left").select(
        F.col("given").alias("key"), "packed", "starts", "ends")).withColumnRenamed("key", key)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what remains."""
    return remove_repeated_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
