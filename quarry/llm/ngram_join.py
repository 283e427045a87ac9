"""Join texts by the Jaccard similarity of their word n-grams, cut vertically.

All n-grams have one global order, that of their hashes. Cut into fragments, it
cuts every text's set into segments. Sets that are similar enough differ in so
few n-grams that some of their segments are equal, which finds the pairs to
compare. Their overlaps are counted fragment by fragment, each in a task of its
own, and summed per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import slices, stored, table
from quarry.llm.graph import components

NGRAM_WORDS = 3
#: Two texts link when 100 * common >= LINK_PERCENT * all n-grams of both.
LINK_PERCENT = 90
#: Fragments in which overlaps are counted.
FRAGMENTS = 8
#: Members of a group of equal segments with which all others are compared first.
LEADERS = 4
#: N-grams in a block of members of a large group. One task compares the sketches of two blocks.
BLOCK_NGRAMS = 20_000_000

_SLICE_BYTES = 2 << 20
_KNOWN_WORDS = 200_000
_random = np.random.default_rng(77)
_PLACE = _random.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_sets(texts: list[bytes | None], words: int) -> Iterator[np.ndarray]:
    """Hashes of the different n-grams of each UTF-8 text, in their global order.

    Words end at ASCII white space and A-Z count as a-z. A text of fewer than
    ``words`` words has one n-gram, a text without words none.
    """
    hashes = _WordHashes()
    for text in texts:
        if len(hashes) > _KNOWN_WORDS:
            hashes.clear()
        found = (text or b"").lower().split()
        own = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
        width = min(words, len(own))
        if width:
            total = np.full(len(own) - width + 1, width, np.uint64)
            for i in range(width):
                total += _mixed(own[i:len(own) - width + 1 + i] * _PLACE[i])
            own = np.unique(_mixed(total))
        yield own


def _size_limits() -> np.ndarray:
    """Where classes of set sizes start; each is a quarter wider than the one before."""
    limits = [1]
    while limits[-1] < 2**40:
        limits.append(max(limits[-1] + 1, limits[-1] * 5 // 4))
    return np.array(limits)


_SIZES = _size_limits()


def segment_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each segment of a set that may equal one of a linked set.

    The smaller set of a pair sets the number of fragments: two more than the
    n-grams in which the pair can differ, so at least two segments are equal.
    A set counts for its own class of sizes and for those of its smaller partners.
    Empty segments are left out unless a set has so many that no others need be equal.
    """
    n, keys = len(ngrams), []
    if not n:
        return np.zeros(0, np.int64)
    digests = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(ngrams + np.uint64(1)), dtype=np.uint64)])
    first, last = np.searchsorted(_SIZES, [-(-n * percent // 100), n], "right") - 1
    for size in range(first, last + 1):
        differ = (int(_SIZES[size + 1]) - 1) * (100 - percent) // percent
        if not differ:
            continue  # only equal sets link
        fragments = differ + 2
        starts = (np.arange(1, fragments, dtype=np.float64) * (2.0**64 / fragments)).astype(np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(ngrams, starts), [n]])
        full = np.diff(cuts) > 0
        if np.count_nonzero(~full) >= 2:
            full[:] = True
        segments = digests[cuts[1:]] - digests[cuts[:-1]]
        places = np.arange(fragments, dtype=np.uint64) + np.uint64(size << 40)
        keys.append(_mixed(_mixed(segments) + places * _PLACE[0])[full])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _set_id(ngrams: np.ndarray) -> bytes:
    return hashlib.blake2b(ngrams.tobytes(), digest_size=16).digest()


def _source(key: str, text: str) -> Column:
    """Tells where a text stands. Copies differ by their keys, so that a join by it deals them out evenly."""
    return F.struct(F.xxhash64(key).alias("key"), F.md5(text).alias("text"))


def segmented(docs: DataFrame, *, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row its key, its source, the size of its set, a digest of the set and the keys of its segments."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL(
        "source struct<key:long,text:string>, n_shingles long, set_id binary, segments array<long>")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            sizes, ids, segments = [], [], []
            for own in ngram_sets(batch.column("text").cast(pa.binary()).to_pylist(), words):
                sizes.append(len(own))
                ids.append(_set_id(own))
                segments.append(segment_keys(own, percent))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("source"), pa.array(sizes, pa.int64()),
                                              pa.array(ids, pa.binary()), pa.array(segments, pa.list_(pa.int64()))], names=schema.names)

    return docs.select(F.col(key).alias("key"), _source(key, text).alias("source"), F.col(text).alias("text")).mapInArrow(run, schema)


def odd_sketch(ngrams: np.ndarray) -> np.ndarray:
    """A bitmap, set where an odd number of n-grams falls, of 8 to 16 bits for each of them.

    Two bitmaps differ in no more bits than their sets in n-grams. A bitmap's
    halves, combined by exclusive or, are the bitmap of half the size.
    """
    size = max(64, 8 << (len(ngrams) - 1).bit_length())
    return np.packbits((np.bincount((_mixed(ngrams) % np.uint64(size)).astype(np.int64), minlength=size) & 1).astype(np.uint8))


def _folded(sketch: bytes, width: int) -> np.ndarray:
    """The bitmap of ``width`` bytes that a sketch of that size or more holds."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width // 8))


def _whole_sets(docs: DataFrame, wanted: DataFrame, *, key: str, text: str, words: int) -> DataFrame:
    """For each ``wanted`` set (node, source) its sketch and its n-grams, cut into fragments."""
    starts = (np.arange(1, FRAGMENTS, dtype=np.uint64) * np.uint64(2**64 // FRAGMENTS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            sets = list(ngram_sets(batch.column("text").cast(pa.binary()).to_pylist(), words))
            yield pa.RecordBatch.from_arrays([
                batch.column("node"), pa.array([odd_sketch(own).tobytes() for own in sets], pa.binary()),
                pa.array([np.split(own.view(np.int64), np.searchsorted(own, starts)) for own in sets],
                         pa.list_(pa.list_(pa.int64())))], names=["node", "sketch", "fragments"])

    texts = docs.select(_source(key, text).alias("source"), F.col(text).alias("text"))
    chosen = texts.join(wanted, "source").select("node", "text").dropDuplicates(["node"])  # a whole row may be repeated
    return chosen.mapInArrow(run, "node long, sketch binary, fragments array<array<long>>")


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that can link by their sketches, a fraction of the size of their n-grams. ``sizes`` is that of both sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            differ = np.zeros(batch.num_rows, np.int64)
            for i, (own, other) in enumerate(zip(batch.column("own").to_pylist(), batch.column("other").to_pylist())):
                width = min(len(own), len(other))
                differ[i] = np.bitwise_count(_folded(own, width) ^ _folded(other, width)).sum(dtype=np.int64)
            possible = differ * (100 + percent) <= batch.column("sizes").to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(possible))

    own = sets.select(F.col("node").alias("a"), F.col("sketch").alias("own"))
    other = sets.select(F.col("node").alias("b"), F.col("sketch").alias("other"))
    return pairs.join(own, "a").join(other, "b").select("a", "b", "sizes", "own", "other").mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link, from the overlaps counted in each fragment.

    ``pairs`` is stored, so its size is known: only sets that it names are moved, and none if it is small.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    parts = sets.join(named, "node", "left_semi").select("node", F.posexplode("fragments").alias("fragment", "ngrams"))
    own = parts.select(F.col("node").alias("a"), "fragment", F.col("ngrams").alias("own"))
    other = parts.select(F.col("node").alias("b"), "fragment", F.col("ngrams").alias("other"))
    return (pairs.join(own, "a").join(other, ["b", "fragment"]).groupBy("a", "b").agg(
        F.sum(F.size(F.array_intersect("own", "other"))).alias("common"), F.sum(F.size("own") + F.size("other")).alias("sizes"))
        .where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("a", "b"))


def _possible_links(members: DataFrame, percent: int, block_ngrams: int, nearest: bool) -> DataFrame:
    """Pairs of a group (segment) that lie in different components and that their sketches don't rule out.

    ``members`` has segment, node, component, n_shingles and sketch. With
    ``nearest``, a member is paired with the nearest one of each other component
    only, and ``more`` tells whether that left out others. Large groups are cut
    into blocks; each pair of blocks is compared by itself.
    """
    blocks = members.groupBy("segment").agg(F.ceil(F.sum("n_shingles") / block_ngrams).cast("int").alias("blocks"))
    placed = members.join(blocks, "segment").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("own", other).alias("first"), F.greatest("own", other).alias("second")))))

    def run(group: pa.Table) -> pa.Table:
        block = group.column("block")[0].as_py()
        columns = [group.column(c).to_numpy() for c in ("node", "component", "n_shingles", "own")]
        sketches = group.column("sketch").to_pylist()
        widths, pairs = np.array([len(s) for s in sketches]), []
        for width in np.unique(widths):  # linked sets differ in size by less than two such steps
            near = np.flatnonzero((widths == width) | (widths == 2 * width))
            node, component, size, own = (c[near] for c in columns)
            bits = np.stack([_folded(sketches[i], width) for i in near])
            narrow = widths[near] == width
            for i in np.flatnonzero(narrow):
                other = np.flatnonzero((component != component[i]) & (~narrow | (node > node[i])) & (
                    own == (block["second"] if own[i] == block["first"] else block["first"])))
                differ = np.bitwise_count(bits[other] ^ bits[i]).sum(axis=1, dtype=np.int64)
                possible = differ * (100 + percent) <= (size[other] + size[i]) * (100 - percent)
                other = other[possible]
                found = len(other)
                if nearest and found:
                    other = other[np.argsort(differ[possible], kind="stable")]
                    other = other[np.unique(component[other], return_index=True)[1]]
                pairs += [(min(node[i], n), max(node[i], n), found > len(other)) for n in node[other]]
        rows = np.array(pairs, np.int64).reshape(-1, 3)
        return pa.table({"segment": np.full(len(rows), group.column("segment")[0].as_py()), "a": rows[:, 0], "b": rows[:, 1],
                         "more": rows[:, 2] > 0})

    return placed.select("segment", "block", "own", "node", "component", "n_shingles", "sketch").groupBy(
        "segment", "block").applyInArrow(run, "segment long, a long, b long, more boolean")


def ngram_components(docs: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = NGRAM_WORDS,
                     percent: int = LINK_PERCENT, leaders: int = LEADERS, block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """Group documents that are linked, directly or over others, by almost equal sets of word n-grams.

    Returns for every row its key, ``n_shingles`` (the size of its set) and
    ``component_id``, the smallest key reachable, its own included. Null and
    empty texts link with nothing and keep their own key. Equal sets are one
    node, so repeated rows, rows that repeat a key and rows without one are all
    linked by their texts; only a component without any key has none.
    ``percent`` is 67 or more.

    In each group of sets with an equal segment, all are compared with a few
    leading ones. Groups that still hold several components are compared
    pair by pair, by sketches that never rule out a link, first for the nearest pairs
    and again only where these were not all that could link.
    """
    rows = stored(segmented(docs, key=key, text=text, words=words, percent=percent), "ngram-segments")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("key"), F.min("source").alias("source"), F.first("n_shingles").alias("n_shingles"),
        F.first("segments").alias("segments")).withColumn("node", F.monotonically_increasing_id()), "ngram-sets")
    cut = sets.select("node", F.col("n_shingles").cast("int").alias("n_shingles"), F.explode("segments").alias("segment"))
    members = stored(cut.withColumn("size", F.count("*").over(Window.partitionBy("segment"))).where("size > 1"), "ngram-groups")

    reach = members.groupBy("node").agg(F.sum("size").alias("reach"))
    leading = members.join(reach, "node").withColumn("rank", F.row_number().over(
        Window.partitionBy("segment").orderBy(F.desc("reach"), "node"))).where(F.col("rank") <= leaders).select(
        "segment", F.col("node").alias("leader"), F.col("n_shingles").alias("leader_n"))
    similar_size = 100 * F.least("n_shingles", "leader_n") >= percent * F.greatest("n_shingles", "leader_n")
    pairs = members.join(leading, "segment").where((F.col("node") != F.col("leader")) & similar_size).select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"),
        (F.col("n_shingles") + F.col("leader_n")).alias("sizes")).distinct()
    wanted = sets.select("node", "source").join(reach, "node", "left_semi")
    whole = stored(_whole_sets(docs, wanted, key=key, text=text, words=words), "ngram-whole-sets")
    links = stored(_linked(stored(_not_ruled_out(pairs, whole, percent), "ngram-pairs"), whole, percent), "ngram-links")
    joined = components(links)

    def placed(groups: DataFrame) -> DataFrame:
        return groups.join(joined.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").withColumn(
            "component", F.coalesce("component", "node")).drop("member")

    large = members.where(F.col("size") > leaders)
    for nearest in (True, False):
        mixed = placed(large).groupBy("segment").agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"),
            F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y")).where(
            "least != most").groupBy("n", "x", "y").agg(F.min("segment").alias("segment"))  # one for equal members
        possible = stored(_possible_links(placed(large.join(mixed.select("segment"), "segment")).join(
            whole.select("node", "sketch"), "node"), percent, block_ngrams, nearest), "ngram-possible")
        more = stored(_linked(possible.select("a", "b").distinct(), whole, percent), "ngram-links")
        if not more.isEmpty():
            links = links.union(more)
            joined = components(links)
        left = possible.where("more").select("segment").distinct()
        if left.isEmpty():
            break
        large = large.join(left, "segment", "left_semi")

    named = placed(sets.select("set_id", "key", "node"))
    least = named.groupBy("component").agg(F.min("key").alias("component_id"))
    return rows.select("key", "n_shingles", "set_id").join(
        named.join(least, "component").select("set_id", "component_id"), "set_id", "left").select(
        F.col("key").alias(key), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))


def document_ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are almost the same, word for word."""
    return ngram_components(table(spark, tables_dir, "documents"))
