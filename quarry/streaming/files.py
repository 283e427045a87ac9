"""Streaming jobs over landed files: trip CSV lines, gradebook files and wine archives.

Each landed file is picked up once by the file stream source; the query
checkpoint remembers which files were processed, and every batch writes a
batch-id-versioned state table (or one batch partition of an append-only
log), so a stop and restart never loses or repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.gradebook import score_lines
from quarry.plans.trip_files import csv_tip_frequency
from quarry.plans.wine import PROFILE_COLUMNS, archive_profiles
from quarry.session import run_dir, small_table
from quarry.sources.tables import GRADE_LINES_SCHEMA, TRIP_LINES_SCHEMA, WINE_LINES_SCHEMA
from quarry.streaming.state import BatchLog, UpsertTable, VersionedTable, run_available


def table_lines_stream(spark: SparkSession, tables_dir: str, name: str, schema,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A line table of the warehouse folder as a stream source."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")


def landed_text_lines(spark: SparkSession, landing: str, glob: str = "*.csv") -> DataFrame:
    """Raw text files landing under ``landing`` as a stream of ``(file, line)``."""
    return (spark.readStream.schema("value string").option("pathGlobFilter", glob).text(landing)
            .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")))


def tip_frequency_stream(lines: DataFrame, out_dir: str, checkpoint: str, min_total: float = 10.0):
    """Running tip-text frequencies over a stream of trip CSV lines."""
    table = VersionedTable(f"{out_dir}/tips", "tip_text string, n long")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = csv_tip_frequency(batch, min_total)
        prev = table.read(spark, before=batch_id)
        merged = fresh if prev is None else prev.unionByName(fresh)
        table.write(merged.groupBy("tip_text").agg(F.sum("n").alias("n")), batch_id)

    run_available(lines, process, checkpoint)
    return table


def stream_tip_frequency_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tip-text frequencies kept as a running table while trip CSV lines stream in."""
    base = out_dir or run_dir(spark, "tip_frequency_stream")
    src = table_lines_stream(spark, tables_dir, "trip_lines", TRIP_LINES_SCHEMA)
    table = tip_frequency_stream(src, base, f"{base}/checkpoint")
    out = table.read(spark)
    return out if out is not None else small_table(spark, [], "tip_text string, n long")


SCORECARD_STATE = ("student_id long, file string, line_no int, name string, n_scores int, total double, "
                   "average double, status string")


def scorecard_stream(lines: DataFrame, out_dir: str, checkpoint: str, compact_every: int = 8):
    """Upserts each batch's students into the scorecard table; the line that is later by
    (file, line number) wins, within a batch and across batches."""
    columns = ["student_id", "file", "line_no", "name", "n_scores", "total", "average", "status"]
    table = UpsertTable(f"{out_dir}/scorecard", "student_id", ["file", "line_no"], columns, compact_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.apply(score_lines(batch).select(*columns), batch_id)

    run_available(lines, process, checkpoint)
    return table


def stream_gradebook_scorecard(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scorecard table kept up to date while gradebook files stream in."""
    base = out_dir or run_dir(spark, "scorecard_stream")
    src = table_lines_stream(spark, tables_dir, "grade_lines", GRADE_LINES_SCHEMA)
    table = scorecard_stream(src, base, f"{base}/checkpoint")
    out = table.read(spark)
    cols = ["student_id", "name", "n_scores", "total", "average", "status"]
    return out.select(*cols) if out is not None else small_table(
        spark, [], "student_id long, name string, n_scores int, total double, average double, status string")


def archive_profile_stream(lines: DataFrame, out_dir: str, checkpoint: str):
    """Profiles every newly delivered archive once and appends the rows to the profile log.
    Archives already in the log are skipped, so a re-delivered path is not profiled twice."""
    log = BatchLog(f"{out_dir}/profiles")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = log.read(spark)
        new = batch
        if done is not None:
            earlier = done.where(F.col("batch") != batch_id).select("archive").distinct()
            new = batch.join(earlier, "archive", "left_anti")
        log.write(archive_profiles(new), batch_id)

    run_available(lines, process, checkpoint)
    return log


def stream_wine_archive_profiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles of every wine archive, appended once per archive as deliveries stream in."""
    base = out_dir or run_dir(spark, "wine_profile_stream")
    src = table_lines_stream(spark, tables_dir, "wine_lines", WINE_LINES_SCHEMA)
    out = archive_profile_stream(src, base, f"{base}/checkpoint").read(spark)
    if out is None:
        return archive_profiles(small_table(spark, [], WINE_LINES_SCHEMA))
    return out.select(*PROFILE_COLUMNS)


def typed_trip_load_stream(lines: DataFrame, out_dir: str, checkpoint: str):
    """Loads streamed trip CSV lines into typed records and a quarantine, one logged folder per
    batch for each. Batches should carry whole files (a table or whole-file stream), so that each
    file's header is checked with its lines; files whose header is not the expected one are
    quarantined whole, as in the batch loader."""
    from quarry.plans.trip_files import TRIP_CSV_COLUMNS, TRIP_RECORD_SCHEMA, classify_trip_lines
    from quarry.functions.text import split_fields

    records = BatchLog(f"{out_dir}/records")
    quarantine = BatchLog(f"{out_dir}/quarantine")
    expected = F.array(*[F.lit(c) for c in TRIP_CSV_COLUMNS])

    def process(batch: DataFrame, batch_id: int) -> None:
        bad = (batch.where(F.col("line_no") == 1)
               .where(~F.coalesce(split_fields("line", ",") == expected, F.lit(False)))
               .select("file", F.lit(True).alias("_bad")))
        classified = (classify_trip_lines(batch.join(bad, "file", "left"))
                      .where(F.col("kind").isin("record", "reject")).cache())
        ok = F.col("_bad").isNull()
        records.write(classified.where(ok & (F.col("kind") == "record"))
                      .select(*TRIP_RECORD_SCHEMA.fieldNames()), batch_id)
        quarantine.write(classified.where(~ok | (F.col("kind") == "reject")).select(
            "file", "line_no", F.when(~ok, F.lit("header")).otherwise(F.col("reason")).alias("reason"), "line"),
            batch_id)
        classified.unpersist()

    run_available(lines, process, checkpoint)
    return records, quarantine


def stream_trip_lines_typed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed trip records loaded from streamed trip CSV lines; the quarantine is kept beside them."""
    from quarry.plans.trip_files import TRIP_RECORD_SCHEMA

    base = out_dir or run_dir(spark, "trip_load_stream")
    src = table_lines_stream(spark, tables_dir, "trip_lines", TRIP_LINES_SCHEMA)
    records, _ = typed_trip_load_stream(src, base, f"{base}/checkpoint")
    out = records.read(spark)
    if out is None:
        return small_table(spark, [], TRIP_RECORD_SCHEMA)
    return out.select(*TRIP_RECORD_SCHEMA.fieldNames())
