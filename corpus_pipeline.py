"""A text corpus made ready for training: clean, without copies, test questions or personal data, and tokenised.

Every stage reads all documents that the stage before it kept. Stages write
Parquet, so a run can be continued from any of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontaminate, near_duplicates, personal_data, toxicity
from quarry.llm.common import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    scored = docs.withColumn("_toxicity", toxicity.toxicity_of(F.col("text"), model, spark)["score"])
    return scored.where(F.col("_toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Rows are told apart by a number of their own, so missing and repeated ids
    neither save a copy nor cost another text. Documents without words all stay.
    """
    rows = stored(docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text")).withColumn(
        "_row", F.monotonically_increasing_id()), "numbered-documents")
    copies = near_duplicates.near_duplicate_components(rows, key="_row").where(~F.col("kept")).select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark item. The text alone decides, whatever its id."""
    texts = docs.withColumn("_text_id", F.sha2("text", 256))
    hits = decontaminate.benchmark_hits(texts, table(spark, sf_dir, "benchmark"), key="_text_id").where("n_hit > 0")
    return texts.join(hits.select("_text_id").distinct(), "_text_id", "left_anti").select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that would reveal it; ``n_chars`` follows the new text."""
    clean = personal_data.hide_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests that show what they decode to."""
    return byte_bpe.encoded_corpus(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", hide_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
