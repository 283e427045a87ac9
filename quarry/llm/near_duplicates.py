"""Near-duplicate documents by MinHash bands, odd sketches and full comparison.

Every text becomes its set of five-word shingles. MinHash samples put similar
sets into common bands. The samples are also folded into an odd sketch, a
bitmap of parities: the bits in which two sketches differ tell how many samples
differ, precisely where similarity is high. Pairs whose sketches allow a link
are then compared on their full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import slices, stored, table
from quarry.llm.graph import components

SHINGLE_WORDS = 5
BANDS, BAND_SAMPLES = 28, 4
#: The sketch folds the least shingle of each of so many ranges of hashes into so many bits.
SKETCH_SAMPLES, SKETCH_BITS = 4096, 4096
#: A pair links when 100 * common >= LINK_PERCENT * all shingles.
LINK_PERCENT = 75
#: Standard deviations by which a sketch may miss the expected overlap of a linked pair.
SKETCH_MARGIN = 5
#: Shingles that a block of a bucket's members has, about. One task compares two blocks.
BLOCK_SHINGLES = 1_000_000

_SLICE_BYTES = 2 << 20
_random = np.random.default_rng(20240517)


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE = _odd(256)
for _letter in range(ord("A"), ord("Z") + 1):
    _BYTE[_letter] = _BYTE[_letter + 32]
_BYTE[[0x20, *range(0x09, 0x0E)]] = 0  # these separate words
_PLACE = _odd(SHINGLE_WORDS)
_FACTOR, _SHIFT = (_odd(BANDS * BAND_SAMPLES).astype(np.uint32) for _ in range(2))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each UTF-8 text.

    Words end at white space and A-Z count as a-z. A text of fewer than five
    words has one shingle, a text without words none.
    """
    raw = np.frombuffer(b"\n".join(text or b"" for text in texts) + b"\n", np.uint8)
    value = _BYTE[raw]
    inside = value != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if len(starts):
        words = np.add.reduceat(value * _powers(_BASE, len(raw)), starts) * _powers(_INVERSE, len(raw))[starts]
        words = _mixed(words)
    bounds = np.searchsorted(starts, np.cumsum([0, *[len(text or b"") + 1 for text in texts]]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        width = min(SHINGLE_WORDS, b - a)
        if not width:
            yield np.zeros(0, np.uint64)
            continue
        total = np.full(b - a - width + 1, width, np.uint64)
        for i in range(width):
            total += words[a + i:b - width + 1 + i] * _PLACE[i]
        yield np.unique(_mixed(total))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A hash for each band of MinHash samples; bands differ in their keys too."""
    least = np.full(len(_FACTOR), 2**32 - 1, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 256):
        least = np.minimum(least, ((short[i:i + 256, None] ^ _SHIFT) * _FACTOR).min(axis=0))
    rows = least.reshape(BANDS, BAND_SAMPLES).astype(np.uint64) * _PLACE[:BAND_SAMPLES]
    return _mixed(_mixed(rows).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def odd_sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap that is set where an odd number of samples falls, from sorted shingles."""
    ranges = shingles >> np.uint64(64 - SKETCH_SAMPLES.bit_length() + 1)
    least = shingles[np.concatenate([[True], ranges[1:] != ranges[:-1]])] if len(shingles) else shingles
    places = (_mixed(least) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=SKETCH_BITS) & 1).astype(np.uint8))


def may_link(sketch: np.ndarray, size: np.ndarray, other: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Whether sketches (rows of 64-bit words) leave room for a link; broadcasts over pairs.

    The parities that differ estimate how many samples only one set has. A pair
    at the link threshold would have an expected number of them, which follows
    from the sizes; pairs far above it are out.
    """
    differ = np.bitwise_count(sketch ^ other).sum(axis=-1, dtype=np.int64)
    least = LINK_PERCENT / 100
    union = (size + other_size) / (1 + least)
    ranges = SKETCH_SAMPLES * -np.expm1(-union / SKETCH_SAMPLES)  # that hold a shingle of either
    single = (1 - least) * ranges * (1 + ranges / SKETCH_SAMPLES)  # full ranges differ in two samples
    expected = SKETCH_BITS / 2 * -np.expm1(-2 * single / SKETCH_BITS)
    unseen = np.minimum(1, 2 * (1 - ranges / union))  # small sets are sampled almost whole
    variance = 4 * ranges * least * (1 - least) * unseen + 2 * single ** 2 / SKETCH_BITS + 1
    return differ <= expected + SKETCH_MARGIN * np.sqrt(variance)


def sketched(docs: DataFrame, *, key: str, text: str) -> DataFrame:
    """Per row its key, number of shingles, a digest of the set, band keys and sketch."""
    kind = "n_shingles long, set_id binary, bands array<long>, sketch binary"
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType), *T.StructType.fromDDL(kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            sizes, digests, bands, sketches = [], [], [], []
            for own in shingle_sets(batch.column("text").cast(pa.binary()).to_pylist()):
                sizes.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                bands.append(band_keys(own) if len(own) else own.view(np.int64))
                sketches.append(odd_sketch(own).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], names=schema.names)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def _full_sets(docs: DataFrame, members: DataFrame, *, key: str, text: str) -> DataFrame:
    """The whole shingle set of each representative in ``members``."""
    schema = T.StructType([members.schema["rep"], T.StructField("shingles", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE_BYTES):
            own = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))],
                names=schema.names)

    texts = docs.select(F.col(key).alias("rep"), F.col(text).alias("text"))
    return texts.join(members.select("rep").distinct(), "rep", "left_semi").mapInArrow(run, schema)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets overlap enough. A key with several texts links by any of them."""
    common = F.size(F.array_intersect("own", "other"))
    return (pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("own")), "a")
            .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("other")), "b")
            .where(100 * common >= LINK_PERCENT * (F.size("own") + F.size("other") - common)).select("a", "b"))


def _linked_within_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Links between members of a bucket that lie in different components.

    ``members`` has band, rep, component, n_shingles, sketch, bands and shingles.
    Large buckets are cut into blocks, and each pair of blocks is a group of its
    own. A pair is compared only in the first bucket that it shares, by its
    sketches and then, if these allow a link, by its full sets.
    """
    blocks = members.groupBy("band").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "band").withColumn("own", own).withColumn(
        "block", F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
            F.least("own", other).alias("first"), F.greatest("own", other).alias("second")))))
    schema = T.StructType([T.StructField(name, members.schema["rep"].dataType) for name in "ab"])

    def run(group: pa.Table) -> pa.Table:
        band, block = group.column("band")[0].as_py(), group.column("block")[0].as_py()
        reps, components, sizes, of = (
            group.column(c).to_numpy() for c in ("rep", "component", "n_shingles", "own"))
        sketch = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint64).reshape(len(reps), -1)
        bands = np.stack(group.column("bands").to_numpy())
        shingles = group.column("shingles").to_numpy()
        here = int(np.flatnonzero(bands[0] == band)[0])
        components = components.copy()
        right, links = np.flatnonzero(of == block["second"]), []
        for i in np.flatnonzero(of == block["first"]):
            other = right[components[right] != components[i]]
            if block["first"] == block["second"]:
                other = other[reps[other] > reps[i]]
            other = other[may_link(sketch[i], sizes[i], sketch[other], sizes[other])]
            for j in other[~(bands[other, :here] == bands[i, :here]).any(axis=1)]:
                if components[i] != components[j]:
                    common = len(np.intersect1d(shingles[i], shingles[j], assume_unique=True))
                    if 100 * common >= LINK_PERCENT * (sizes[i] + sizes[j] - common):
                        links.append((reps[i], reps[j]))
                        components[components == components[j]] = components[i]
        found = np.array(links, reps.dtype).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return placed.select("band", "block", "own", "rep", "component", "n_shingles", "sketch", "bands", "shingles").groupBy(
        "band", "block").applyInArrow(run, schema)


def near_duplicate_components(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                              block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents that are linked, directly or over others, by near-equal text.

    Returns for every row its key, ``n_shingles``, ``component_id`` (the smallest
    key reachable, its own included) and ``kept`` (it has that smallest key).
    Keys are whole numbers. Documents without words, null texts included, link
    with nothing; rows without a key form no links and have no component.
    Repeated rows share a component.

    Rows with equal sets are one class, named by its smallest key, and only
    classes are compared. In each bucket, every class is first compared with the
    most central one, which joins large groups by few links. What then still
    lies in different components is compared in full, by sketches first.
    """
    rows = stored(sketched(docs, key=key, text=text), "near-duplicate-sketches")
    classes = stored(rows.where("n_shingles > 0 AND key IS NOT NULL").groupBy("set_id").agg(
        F.min("key").alias("rep")), "near-duplicate-classes")
    chosen = rows.join(classes, (rows.set_id == classes.set_id) & (rows.key == classes.rep)).dropDuplicates(["rep"])
    banded = chosen.select("rep", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(banded.join(shared, "band"), "near-duplicate-buckets")

    central = members.groupBy("rep").agg(F.sum("size").alias("reach"))
    ranked = members.join(central, "rep")
    pivots = ranked.groupBy("band").agg(F.max(F.struct("reach", "rep"))["rep"].alias("pivot"))
    sketches = stored(chosen.join(central, "rep", "left_semi").select("rep", "n_shingles", "sketch", "bands"),
                      "near-duplicate-members")
    sets = stored(_full_sets(docs, central, key=key, text=text), "near-duplicate-sets")
    stars = members.join(pivots, "band").where("rep != pivot").select(
        F.least("rep", "pivot").alias("a"), F.greatest("rep", "pivot").alias("b")).distinct()
    links = stored(_linked(stars, sets), "near-duplicate-links")
    joined = components(links)

    placed = members.join(joined.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least != most").select("band")
    compared = placed.join(mixed, "band").join(sketches, "rep").join(sets, "rep")
    rest = stored(_linked_within_buckets(compared, block_shingles), "near-duplicate-links")
    if not rest.isEmpty():
        joined = components(links.union(rest))

    named = classes.join(joined.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component_id"))
    component = F.when(F.col("key").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("key"))
    return (rows.select("key", "n_shingles", "set_id").join(named, "set_id", "left")
            .select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("key"), F.lit(True)).alias("kept")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    return near_duplicate_components(table(spark, tables_dir, "documents"))
