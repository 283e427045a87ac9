"""Byte-level BPE encoding and decoding of whole documents.

The vocabulary comes as a rank file (a base64 token and its rank on each
line). A merge table for the ``tokenizers`` library is derived from the
ranks: every way to cut a token into two known tokens is a merge, and the
token's rank orders it. Tokens that are cut inside a character keep the
character's span as their offsets.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.common import slices, table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

#: How text is cut into the pieces that merges never cross.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SLICE_BYTES = 1 << 20
_CACHE_ENTRIES = 400_000
_CACHED_CHARS = 48
_pieces = regex.compile(SPLIT_PATTERN).findall


@functools.cache
def newer_characters() -> dict[int, str]:
    """Letters and digits of ``regex`` that ``tiktoken``, with older Unicode tables, takes for signs; each with a sign to stand for it."""
    import tiktoken

    every = "".join(map(chr, itertools.chain(range(0xD800), range(0xE000, 0x110000))))
    newer: set[str] = set()
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        newer |= set(regex.findall(kind, every)).difference(known.decode(known.encode_ordinary(every)))
    return dict.fromkeys(map(ord, newer), "!")


def split_pieces(text: str) -> list[str]:
    """The pieces of a text, cut where ``tiktoken`` cuts them."""
    if text.isascii() or newer_characters().keys().isdisjoint(map(ord, text)):
        return _pieces(text)
    ends = list(itertools.accumulate(map(len, _pieces(text.translate(newer_characters()))), initial=0))
    return [text[a:b] for a, b in itertools.pairwise(ends)]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in content.splitlines() if line.strip())}


def vocabulary(ranks: dict[bytes, int]) -> dict[bytes, str]:
    """Each token as text, a character for each byte."""
    shown = dict(enumerate(byte_characters()))
    return {token: token.decode("latin-1").translate(shown) for token in ranks}


def build_tokenizer(ranks: dict[bytes, int]):
    """A ``tokenizers`` model that merges by the ranks within one piece, without special tokens."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    text = vocabulary(ranks)
    merges = [(text[token[:i]], text[token[i:]])
              for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token))
              if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(
        vocab={text[token]: rank for token, rank in ranks.items()}, merges=merges, ignore_merges=True,
        cache_capacity=0))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class Encoder:
    """Encodes texts piece by piece, each distinct piece once.

    Merges never cross the pieces of the split pattern, so the ids of a text
    are those of its pieces in a row. Known pieces are kept as packed 32-bit
    numbers; beyond a fixed count, only those of the texts at hand stay.
    """

    def __init__(self, tokenizer, offsets: bool = False):
        self.tokenizer, self.offsets = tokenizer, offsets
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece; with offsets, rows of ids, starts and ends."""
        if not self.offsets:
            coded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
            return {piece: array("i", e.ids).tobytes() for piece, e in zip(pieces, coded)}
        coded = self.tokenizer.encode_batch(pieces, add_special_tokens=False)
        return {piece: array("i", itertools.chain.from_iterable((i, *span) for i, span in zip(e.ids, e.offsets))).tobytes()
                for piece, e in zip(pieces, coded)}

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """For each text its ids; with offsets, a row of id, first character and end for each token."""
        cut = [split_pieces(text or "") for text in texts]
        here = set(itertools.chain.from_iterable(cut))
        if len(self.known) > _CACHE_ENTRIES:
            self.known = {piece: self.known[piece] for piece in here & self.known.keys()}
        known = self.known
        new = here.difference(known)
        long = self._learn([piece for piece in new if len(piece) > _CACHED_CHARS])
        known.update(self._learn([piece for piece in new if len(piece) <= _CACHED_CHARS]))
        for pieces in cut:
            coded = [known.get(p) or long[p] for p in pieces] if long else [known[p] for p in pieces]
            tokens = np.frombuffer(b"".join(coded), np.int32)
            if self.offsets:
                tokens = tokens.reshape(-1, 3).copy()
                ends = np.cumsum(np.fromiter(map(len, pieces), np.int32, len(pieces)))
                counts = np.fromiter(map(len, coded), np.int64, len(coded)) // 12
                tokens[:, 1:] += np.repeat(np.concatenate([[0], ends[:-1]]) if len(ends) else ends, counts)[:, None]
            yield tokens


@functools.lru_cache(maxsize=2)
def encoder_for(ranks: bytes, offsets: bool = False) -> Encoder:
    """One encoder for each worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(build_tokenizer(parse_ranks(ranks)), offsets)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _encoding(batches: Iterable[pa.RecordBatch], ranks: bytes, names: list[str]) -> Iterator[pa.RecordBatch]:
    encoder = encoder_for(ranks, len(names) > 1)
    for batch in slices(batches, "text", _SLICE_BYTES):
        coded = list(encoder.encode(batch.column("text").to_pylist()))
        ends = np.cumsum([0, *map(len, coded)]).astype(np.int32)
        values = np.concatenate(coded).reshape(-1, len(names))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), *[pa.ListArray.from_arrays(ends, np.ascontiguousarray(c)) for c in values.T]],
            names=["key", *names])


def encode_documents(docs: DataFrame, ranks: bytes, *, key: str = "doc_id", text: str = "text",
                     offsets: bool = False) -> DataFrame:
    """The key and ``token_ids`` of every row, for the whole text.

    With ``offsets``, ``token_starts`` and ``token_ends`` give each token's
    characters (end exclusive); a token that holds part of a character has the
    span of that character. Null and empty texts have no tokens. Rows come out
    one for one, repeated ones too, without the other columns.
    """
    names = ["token_ids", "token_starts", "token_ends"][: 3 if offsets else 1]
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           *[T.StructField(name, T.ArrayType(T.IntegerType(), False), False) for name in names]])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file of about 1 MB
    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(lambda batches: _encoding(batches, shared.value, names), schema).withColumnRenamed("key", key))


@functools.lru_cache(maxsize=2)
def token_bytes(ranks: bytes) -> list[bytes]:
    """Each id's bytes, by the byte table read backwards."""
    back = {shown: byte for byte, shown in enumerate(byte_characters())}
    ids = parse_ranks(ranks)
    out = [b""] * (1 + max(ids.values()))
    for token, text in vocabulary(ids).items():
        out[ids[token]] = bytes(map(back.__getitem__, text))
    return out


def _decoding(batches: Iterable[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    """Adds ``decoded`` to batches of keys and ``token_ids``."""
    known = token_bytes(ranks)
    for batch in batches:
        ids = batch.column("token_ids")
        values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
        decoded = [b"".join(map(known.__getitem__, values[a:b].tolist())) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), ids, pa.array(decoded, pa.binary())], names=["key", "token_ids", "decoded"])


def _decoded_schema(key: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("key", key), *T.StructType.fromDDL("token_ids array<int>, decoded binary")])


def decode_documents(encoded: DataFrame, ranks: bytes, *, key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """The key, ``token_ids`` and ``decoded``, the bytes that the ids stand for.

    Bytes are joined before anything reads them as text, so characters that
    are split over several tokens come back whole. Null ids decode to nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return (encoded.select(F.col(key).alias("key"), F.coalesce(ids, F.array().cast("array<int>")).alias("token_ids"))
            .mapInArrow(lambda batches: _decoding(batches, shared.value), _decoded_schema(encoded.schema[key].dataType))
            .withColumnRenamed("key", key))


def encoded_corpus(docs: DataFrame, *, tokenizer_dir: str | None = None) -> DataFrame:
    """``token_ids`` of every document, their count, and digests of the ids and of the bytes decoded from them.

    Encoding and decoding follow each other in one task, so each text passes to Python once.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decoding(_encoding(batches, shared.value, ["token_ids"]), shared.value)

    return (docs.select(F.col("doc_id").alias("key"), "text")
            .mapInArrow(run, _decoded_schema(docs.schema["doc_id"].dataType)).select(
        F.col("key").alias("doc_id"), "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256")))


def corpus_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    return encoded_corpus(table(spark, tables_dir, "documents")).drop("token_ids")
