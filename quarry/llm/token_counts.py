"""Token counts of the sections of documents, from one encoding of each whole text."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.byte_bpe import RANK_FILE, encoder_for, read_ranks
from quarry.llm.common import slices, table

_SLICE_BYTES = 4 << 20
_LINE = re.compile(r"[^\n]*\n|[^\n]+")


def lines(text: str) -> list[tuple[int, int]]:
    """First character and end of each line, its line feed included."""
    return [m.span() for m in _LINE.finditer(text)]


def allocate(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """How many tokens each section gets.

    A token goes to the section that holds most of its characters, the earlier
    one if two hold equally many; a token outside all sections goes to none.
    Sections (rows of start and end) are in order and don't overlap.
    """
    place = np.searchsorted(sections[:, 1], starts, "right")
    best, most = np.full(len(starts), -1), np.zeros(len(starts), np.int64)
    while len(sections):
        open_ = np.flatnonzero(place < len(sections))
        open_ = open_[sections[place[open_], 0] < ends[open_]]
        if not len(open_):
            break
        at = place[open_]
        shared = np.minimum(ends[open_], sections[at, 1]) - np.maximum(starts[open_], sections[at, 0])
        better = shared > most[open_]
        best[open_[better]], most[open_[better]] = at[better], shared[better]
        place[open_] += 1
    return np.bincount(best[best >= 0], minlength=len(sections))


def section_tokens(docs: DataFrame, ranks: bytes, *, key: str = "doc_id", text: str = "text",
                   cut: Callable[[str], list[tuple[int, int]]] = lines) -> DataFrame:
    """A row for each section of each text: key, ``section`` from 0, ``start``, ``end`` and ``n_tokens``.

    ``cut`` names the sections by their characters. The text is encoded once, as
    a whole, so the counts add up to those of the document, less tokens outside
    all sections. Null and empty texts have no sections; repeated rows repeat theirs.
    """
    names = ["section", "start", "end", "n_tokens"]
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           *[T.StructField(name, T.IntegerType(), False) for name in names]])
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file of about 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value, True)
        for batch in slices(batches, "text", _SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            rows, owners = [np.zeros((0, 4), np.int64)], [np.zeros(0, np.int64)]
            for i, (own, tokens) in enumerate(zip(texts, encoder.encode(texts))):
                sections = np.array(cut(own or ""), np.int64).reshape(-1, 2)
                counts = allocate(tokens[:, 1], tokens[:, 2], sections)
                rows.append(np.column_stack([np.arange(len(sections)), sections, counts]))
                owners.append(np.full(len(sections), i))
            values = np.concatenate(rows).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(np.concatenate(owners))),
                 *[pa.array(np.ascontiguousarray(column)) for column in values.T]], names=schema.names)

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("key", key))


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each line of every document takes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return section_tokens(table(spark, tables_dir, "documents"), ranks)
