"""Delivered files and archives turned into numbered lines, the input of every job that reads raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import run_dir
from quarry.sources.files import expand_contents, store_text_files, stored_file_lines
from quarry.sources.sinks import read_current, write_table
from quarry.sources.tables import table_path

TEXT_FILE_TABLES = ("trip_files", "gradebook_files")


def delivered_file_line_numbers(spark: SparkSession, tables_dir: str, landing: str | None = None) -> DataFrame:
    """Every line of the delivered trip and gradebook files as ``(source, path, line_no, line)``.

    The contents are stored as text files under ``landing`` (a new folder by
    default) and read back in pieces of any size; numbers run from 1 within
    each file all the same. Blank lines count, a file without lines gives no rows.
    """
    landing = landing or run_dir(spark, "landed-text-files")
    keys = ["source", "path"]
    tables = [spark.read.parquet(table_path(tables_dir, name)).select(F.lit(name).alias("source"), "path", "content")
              for name in TEXT_FILE_TABLES]
    files = tables[0].union(tables[1])
    store_text_files(files, landing, keys)
    return stored_file_lines(spark, landing, files, keys)


def expand_wine_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The lines of all readable wine archives, and the unreadable archives with the reason (``archive, modified_at, error``).

    Archives are expanded once, into a table under ``out_dir``; the unreadable ones are a table of their own there.
    """
    out_dir = out_dir or run_dir(spark, "wine-archives")
    archives = spark.read.parquet(table_path(tables_dir, "wine_archives")).withColumnRenamed("path", "archive").withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz"))
    write_table(expand_contents(archives), f"{out_dir}/lines")
    expanded = read_current(spark, f"{out_dir}/lines")
    write_table(expanded.where("error IS NOT NULL").select("archive", "modified_at", "error"), f"{out_dir}/unreadable")
    return expanded.where("error IS NULL").drop("error"), read_current(spark, f"{out_dir}/unreadable")


def archive_member_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text line in every delivered wine archive; archives that can't be read are set aside under ``out_dir``."""
    return expand_wine_archives(spark, tables_dir, out_dir)[0]
