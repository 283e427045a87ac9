"""Account-file jobs over colon-separated account lines collected from hosts (``account_lines``).

Comment lines (starting with ``#``) and blank lines are skipped; lines are
split on every ``:`` keeping empty fields, field 7 is the login shell with
surrounding white space removed. Shell paths are compared as written, so
``/bin/bash`` and ``/usr/bin/bash`` are different shells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import parse_long, split_fields
from quarry.operators.frequency import value_counts
from quarry.sources.tables import ACCOUNT_LINES_SCHEMA, read_table


def account_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collected account lines, read with their declared schema."""
    return read_table(spark, tables_dir, "account_lines", ACCOUNT_LINES_SCHEMA)


def strip_space(col: Column) -> Column:
    """Removes leading and trailing white space (spaces, tabs, line ends)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def account_entries(lines: DataFrame) -> DataFrame:
    """Non-blank, non-comment lines split into fields: ``host, line_no, n_fields, fields, login,
    uid, shell``; ragged lines are kept."""
    kept = lines.where((F.trim("line") != "") & ~F.col("line").startswith("#"))
    f = split_fields("line", ":")
    return kept.select(
        "host", "line_no", F.size(f).cast("int").alias("n_fields"), f.alias("fields"),
        F.get(f, 0).alias("login"), parse_long(F.get(f, 2)).alias("uid"),
        F.when(F.size(f) >= 7, strip_space(F.get(f, 6))).alias("shell"))


def account_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account line split into fields, ragged rows allowed."""
    return account_entries(account_lines(spark, tables_dir))


ACCOUNT_RECORDS_SQL = """
WITH f AS (SELECT host, line_no, string_split(line, ':') AS f FROM account_lines
           WHERE trim(line) <> '' AND NOT starts_with(line, '#'))
SELECT host, line_no, CAST(len(f) AS INTEGER) AS n_fields, f AS fields, f[1] AS login,
       CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS uid,
       CASE WHEN len(f) >= 7 THEN regexp_replace(f[7], '^\\s+|\\s+$', '', 'g') END AS shell
FROM f
"""


def shell_counts(lines: DataFrame, by_host: bool = False) -> DataFrame:
    """Accounts per login shell (and per host), over lines with at least seven fields."""
    e = account_entries(lines).where(F.col("n_fields") >= 7)
    keys = ["host", "shell"] if by_host else ["shell"]
    return value_counts(e, keys, "users")


def shell_user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per login shell across all hosts, with the report sentence."""
    counts = shell_counts(account_lines(spark, tables_dir))
    return counts.select("shell", "users", F.format_string(
        "%d users are having %s as their default shell", "users", "shell").alias("line"))


SHELL_USER_COUNTS_SQL = """
WITH f AS (SELECT string_split(line, ':') AS f FROM account_lines
           WHERE trim(line) <> '' AND NOT starts_with(line, '#')),
s AS (SELECT regexp_replace(f[7], '^\\s+|\\s+$', '', 'g') AS shell FROM f WHERE len(f) >= 7)
SELECT shell, count(*) AS users, count(*) || ' users are having ' || shell || ' as their default shell' AS line
FROM s GROUP BY shell
"""


def account_shells_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts per login shell on each host."""
    return shell_counts(account_lines(spark, tables_dir), by_host=True)


ACCOUNT_SHELLS_PER_HOST_SQL = """
WITH f AS (SELECT host, string_split(line, ':') AS f FROM account_lines
           WHERE trim(line) <> '' AND NOT starts_with(line, '#'))
SELECT host, regexp_replace(f[7], '^\\s+|\\s+$', '', 'g') AS shell, count(*) AS users
FROM f WHERE len(f) >= 7 GROUP BY 1, 2
"""
