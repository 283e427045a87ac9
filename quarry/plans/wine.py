"""Wine-lab archive jobs over the member lines of delivered ZIP archives (``wine_lines``).

Every CSV member (name ending in ``.csv``) is profiled under its own header
(line 1, ``;``-separated, double quotes removed): one grouped aggregate over
all archives, members and column positions gives n, min, max, mean and
population stddev of the values that are decimal numbers. A column is
numeric when its first data row is made only of digits and dots. Members
that are not CSV (the ``.names`` notes) are ignored.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.rows import printf
from quarry.functions.text import decimal_regex
from quarry.operators.frequency import rank_rows
from quarry.operators.profiling import (cell_stats, data_cells, first_row_numeric, header_names,
                                        profile_lines)
from quarry.session import run_dir, small_table
from quarry.sources.tables import WINE_LINES_SCHEMA, read_table

MEMBER_KEYS = ["archive", "member"]
SEP = ";"
DEFAULT_MARKER = "2026-03-15 00:00:00"

# Markdown report layout: titles and the statistics table head.
REPORT_TITLE = "# Feature Summary for %s"
REPORT_INDEX_TITLE = "## Feature Index and Names"
REPORT_STATS_TITLE = "## Statistics (Numerical Features)"
REPORT_TABLE_HEAD = "| Index | Feature           | Min  | Max  | Mean  | StdDev |"
REPORT_TABLE_RULE = "|-------|-------------------|------|------|-------|--------|"
REPORT_ROW = "| %-5d | %-17s | %-4.2f | %-4.2f | %-5.3f | %-6.3f |"

PROFILE_COLUMNS = ["archive", "member", "idx", "feature", "is_numeric", "n", "min", "max", "mean", "stddev"]


def wine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The member lines of the delivered wine archives, read with their declared schema."""
    return read_table(spark, tables_dir, "wine_lines", WINE_LINES_SCHEMA)


def csv_members(lines: DataFrame) -> DataFrame:
    """Lines of the CSV members only."""
    return lines.where(F.col("member").endswith(".csv"))


def archive_profiles(lines: DataFrame) -> DataFrame:
    """Profile rows of every CSV member of every archive (see module doc)."""
    return profile_lines(csv_members(lines), MEMBER_KEYS, SEP).select(*PROFILE_COLUMNS)


def wine_archive_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive, CSV member and column: name, numeric flag, n, min, max, mean and stddev."""
    return archive_profiles(wine_lines(spark, tables_dir))


_WINE_BASE_SQL = """
WITH m AS (SELECT * FROM wine_lines WHERE ends_with(member, '.csv')),
h AS (SELECT archive, member, CAST(i AS INTEGER) AS idx,
             string_split(replace(line, '"', ''), ';')[i] AS feature
      FROM m, range(1, 1000) r(i) WHERE line_no = 1 AND i <= len(string_split(line, ';'))),
second AS (SELECT archive, member, string_split(line, ';') AS f FROM m WHERE line_no = 2),
fr AS (SELECT h.archive, h.member, h.idx,
              coalesce(regexp_full_match(coalesce(second.f[h.idx], ''), '[0-9.]+'), false) AS numeric_first_row
       FROM h LEFT JOIN second USING (archive, member)),
cells AS (SELECT archive, member, CAST(i AS INTEGER) AS idx, trim(string_split(line, ';')[i]) AS t
          FROM m, range(1, 1000) r(i)
          WHERE line_no > 1 AND trim(line) <> '' AND i <= len(string_split(line, ';'))),
v AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(t AS DOUBLE) END AS v FROM cells),
st AS (SELECT archive, member, idx, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
              stddev_pop(v) AS stddev, count(*) FILTER (WHERE t <> '') AS nonblank,
              count(*) FILTER (WHERE t <> '' AND v IS NULL) AS bad
       FROM v GROUP BY 1, 2, 3),
p AS (SELECT h.archive, h.member, h.idx, h.feature, fr.numeric_first_row AS is_numeric,
             coalesce(st.nonblank > 0 AND st.bad = 0, false) AS numeric_all_rows,
             CASE WHEN fr.numeric_first_row THEN coalesce(st.n, 0) END AS n,
             CASE WHEN fr.numeric_first_row THEN st.min END AS min,
             CASE WHEN fr.numeric_first_row THEN st.max END AS max,
             CASE WHEN fr.numeric_first_row THEN st.mean END AS mean,
             CASE WHEN fr.numeric_first_row THEN st.stddev END AS stddev
      FROM h JOIN fr USING (archive, member, idx) LEFT JOIN st USING (archive, member, idx))
"""

WINE_ARCHIVE_PROFILES_SQL = _WINE_BASE_SQL + """
SELECT archive, member, idx, feature, is_numeric, n, min, max, mean, stddev FROM p
"""


def wine_feature_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered column list of every CSV member of every archive."""
    return header_names(csv_members(wine_lines(spark, tables_dir)), MEMBER_KEYS, SEP)


WINE_FEATURE_INDEX_SQL = _WINE_BASE_SQL + "SELECT archive, member, idx, feature FROM h"


def numeric_columns(lines: DataFrame) -> DataFrame:
    """Both numeric rules per column: the first data row, and every non-blank value."""
    members = csv_members(lines)
    headers = header_names(members, MEMBER_KEYS, SEP)
    first = first_row_numeric(members, headers, MEMBER_KEYS, SEP)
    stats = cell_stats(data_cells(members, MEMBER_KEYS, SEP), MEMBER_KEYS).select(
        *MEMBER_KEYS, "idx", "numeric_all_rows")
    return (headers.join(first, [*MEMBER_KEYS, "idx"], "left")
            .join(stats, [*MEMBER_KEYS, "idx"], "left")
            .select(*MEMBER_KEYS, "idx", "feature",
                    F.coalesce("numeric_first_row", F.lit(False)).alias("numeric_first_row"),
                    F.coalesce("numeric_all_rows", F.lit(False)).alias("numeric_all_rows")))


def detect_numeric_wine_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV member column: numeric by the first data row, and numeric by all rows."""
    return numeric_columns(wine_lines(spark, tables_dir))


DETECT_NUMERIC_WINE_COLUMNS_SQL = _WINE_BASE_SQL + """
SELECT archive, member, idx, feature, is_numeric AS numeric_first_row, numeric_all_rows FROM p
"""


def profile_report(profiles: DataFrame) -> DataFrame:
    """The Markdown feature summary of every profiled member as ``archive, member, line_no, line``.

    Per member: a title, the numbered column list, then one statistics row
    per numeric column with values ('%-4.2f' min and max, '%-5.3f' mean,
    '%-6.3f' stddev; long names widen their cell) and a 'NAME is not numeric'
    line per other column. Numeric columns without values print nothing.
    """
    ncols = profiles.groupBy(*MEMBER_KEYS).agg(F.count(F.lit(1)).alias("_cols"))
    fixed = ncols.select(*MEMBER_KEYS, "_cols", F.inline(F.array(
        F.struct(F.lit(1).alias("line_no"), F.lit("").alias("line")),
        F.struct(F.lit(2).alias("line_no"), F.format_string(REPORT_TITLE, F.col("member")).alias("line")),
        F.struct(F.lit(3).alias("line_no"), F.lit("").alias("line")),
        F.struct(F.lit(4).alias("line_no"), F.lit(REPORT_INDEX_TITLE).alias("line")),
    )))
    tail = ncols.select(*MEMBER_KEYS, F.inline(F.array(
        F.struct((F.col("_cols") + 5).alias("line_no"), F.lit("").alias("line")),
        F.struct((F.col("_cols") + 6).alias("line_no"), F.lit(REPORT_STATS_TITLE).alias("line")),
        F.struct((F.col("_cols") + 7).alias("line_no"), F.lit(REPORT_TABLE_HEAD).alias("line")),
        F.struct((F.col("_cols") + 8).alias("line_no"), F.lit(REPORT_TABLE_RULE).alias("line")),
    )))
    index = profiles.select(*MEMBER_KEYS, (F.col("idx") + 4).alias("line_no"),
                            F.format_string("%d. %s", "idx", "feature").alias("line"))
    stat_line = (F.when(F.col("is_numeric") & (F.col("n") > 0),
                        printf(REPORT_ROW, "idx", "feature", "min", "max", "mean", "stddev"))
                 .when(~F.col("is_numeric"), F.format_string("%s is not numeric", "feature")))
    stats = profiles.select(*MEMBER_KEYS, "idx", stat_line.alias("line")).where(F.col("line").isNotNull())
    stats = (stats.join(ncols, MEMBER_KEYS)
             .withColumn("line_no", F.col("_cols") + 8 + F.row_number().over(
                 Window.partitionBy(*MEMBER_KEYS).orderBy("idx")))
             .select(*MEMBER_KEYS, "line_no", "line"))
    return (fixed.drop("_cols").unionByName(index).unionByName(tail).unionByName(stats)
            .select(*MEMBER_KEYS, F.col("line_no").cast("int").alias("line_no"), "line"))


def write_profile_report(report: DataFrame, path: str) -> None:
    """Writes the report lines as one text file, in archive, member and line order."""
    from quarry.sources.sinks import write_lines
    write_lines(report, path, ["archive", "member", "line_no"], single_file=True)


def wine_profile_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The Markdown feature summary of every CSV member of every archive, also written as text."""
    report = profile_report(archive_profiles(wine_lines(spark, tables_dir))).cache()
    write_profile_report(report, out_path or run_dir(spark, "wine_profile_report"))
    return report


def delivery_summary(lines: DataFrame) -> DataFrame:
    """Per archive: delivery time, number of members (all kinds) and lines."""
    per_member = lines.groupBy("archive", "member").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("_lines"))
    return per_member.groupBy("archive").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.lit(1)).alias("members"),
        F.sum("_lines").alias("lines"))


def latest_delivery(lines: DataFrame) -> DataFrame:
    """The newest archive (ties to the smallest path); raises when there is no archive at all."""
    top = rank_rows(delivery_summary(lines), [F.col("modified_at").desc(), F.col("archive").asc()],
                    k=1).drop("rank")
    if top.isEmpty():
        raise ValueError("no wine archive has been delivered")
    return top.select("archive", "modified_at", "members", "lines")


def latest_wine_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest wine archive delivery with its member and line counts."""
    return latest_delivery(wine_lines(spark, tables_dir))


LATEST_WINE_DELIVERY_SQL = """
SELECT archive, max(modified_at) AS modified_at, count(DISTINCT member) AS members, count(*) AS lines
FROM wine_lines GROUP BY archive ORDER BY modified_at DESC, archive LIMIT 1
"""


def _marker(marker) -> F.Column:
    ts = marker if isinstance(marker, _dt.datetime) else _dt.datetime.fromisoformat(str(marker))
    return F.expr(f"TIMESTAMP_NTZ '{ts.isoformat(sep=' ')}'")


def members_since(lines: DataFrame, marker=DEFAULT_MARKER) -> DataFrame:
    """CSV members of archives delivered strictly after ``marker``, with their data-line counts."""
    newer = csv_members(lines).where(F.col("modified_at") > _marker(marker))
    data = (F.col("line_no") > 1) & (F.trim("line") != "")
    return newer.groupBy("archive", "member").agg(
        F.max("modified_at").alias("modified_at"), F.count(F.when(data, F.lit(1))).alias("data_lines"))


def wine_members_since(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """CSV members of archives delivered after a marker time, for an incremental load."""
    return members_since(wine_lines(spark, tables_dir), marker)


WINE_MEMBERS_SINCE_SQL = """
SELECT archive, member, max(modified_at) AS modified_at,
       count(*) FILTER (WHERE line_no > 1 AND trim(line) <> '') AS data_lines
FROM wine_lines WHERE ends_with(member, '.csv') AND modified_at > TIMESTAMP '2026-03-15 00:00:00'
GROUP BY 1, 2
"""


def wine_profile_latest_delivery(spark: SparkSession, tables_dir: str,
                                 report_path: str | None = None) -> DataFrame:
    """Profiles of the newest archive only; its Markdown report is written too."""
    lines = wine_lines(spark, tables_dir)
    newest = latest_delivery(lines).first()["archive"]
    profiles = archive_profiles(lines.where(F.col("archive") == newest)).cache()
    write_profile_report(profile_report(profiles), report_path or run_dir(spark, "wine_latest_report"))
    return profiles


WINE_PROFILE_LATEST_DELIVERY_SQL = _WINE_BASE_SQL + """
SELECT archive, member, idx, feature, is_numeric, n, min, max, mean, stddev FROM p
WHERE archive = (SELECT archive FROM wine_lines GROUP BY archive
                 ORDER BY max(modified_at) DESC, archive LIMIT 1)
"""


def pooled_profile(lines: DataFrame) -> DataFrame:
    """Statistics per member name and column name pooled over all archives.

    Each cell is attached to its own file's header name, so reordered
    columns pool correctly. Moments are first reduced per (archive, member,
    position) and then merged per (member, name) with the parallel variance
    formula, so raw cells are never joined or shuffled by name.
    """
    members = csv_members(lines)
    headers = header_names(members, MEMBER_KEYS, SEP)
    t = F.trim(F.col("raw"))
    v = F.when(t.rlike(decimal_regex(signed=True, exponent=True)), t.try_cast("double"))
    part = (data_cells(members, MEMBER_KEYS, SEP)
            .groupBy(*MEMBER_KEYS, "idx")
            .agg(F.count(v).alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"),
                 F.avg(v).alias("_mean"), F.var_pop(v).alias("_var")))
    cols = headers.join(part, [*MEMBER_KEYS, "idx"], "left")
    w = Window.partitionBy("member", "feature")
    total_n = F.sum(F.coalesce("_n", F.lit(0))).over(w)
    cols = cols.withColumn("_n_all", total_n).withColumn(
        "_mean_all", F.sum(F.col("_n") * F.col("_mean")).over(w) / F.col("_n_all"))
    m2 = F.col("_n") * (F.col("_var") + F.pow(F.col("_mean") - F.col("_mean_all"), 2))
    archives = (headers.select("member", "feature", "archive").distinct()
                .groupBy("member", "feature").agg(F.count(F.lit(1)).alias("archives")))
    return (cols.groupBy("member", "feature")
            .agg(F.sum(F.coalesce("_n", F.lit(0))).alias("n"),
                 F.min("_min").alias("min"), F.max("_max").alias("max"),
                 F.first("_mean_all", ignorenulls=True).alias("mean"),
                 F.sum(m2).alias("_m2"))
            .join(archives, ["member", "feature"])
            .select("member", "feature", "archives", "n", "min", "max",
                    F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
                    F.when(F.col("n") > 0, F.sqrt(F.greatest(F.col("_m2") / F.col("n"), F.lit(0.0))))
                    .alias("stddev")))


def wine_member_pooled_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics per member name and column name, pooled over all archives by header name."""
    return pooled_profile(wine_lines(spark, tables_dir))


WINE_MEMBER_POOLED_PROFILE_SQL = """
WITH m AS (SELECT * FROM wine_lines WHERE ends_with(member, '.csv')),
h AS (SELECT archive, member, CAST(i AS INTEGER) AS idx,
             string_split(replace(line, '"', ''), ';')[i] AS feature
      FROM m, range(1, 1000) r(i) WHERE line_no = 1 AND i <= len(string_split(line, ';'))),
cells AS (SELECT archive, member, CAST(i AS INTEGER) AS idx, trim(string_split(line, ';')[i]) AS t
          FROM m, range(1, 1000) r(i)
          WHERE line_no > 1 AND trim(line) <> '' AND i <= len(string_split(line, ';'))),
v AS (SELECT h.member, h.feature, CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(t AS DOUBLE) END AS v
      FROM cells JOIN h USING (archive, member, idx))
SELECT a.member, a.feature, a.archives, coalesce(s.n, 0) AS n, s.min, s.max, s.mean, s.stddev
FROM (SELECT member, feature, count(DISTINCT archive) AS archives FROM h GROUP BY 1, 2) a
LEFT JOIN (SELECT member, feature, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean,
                  stddev_pop(v) AS stddev FROM v GROUP BY 1, 2) s USING (member, feature)
"""


def profile_since(lines: DataFrame, marker=DEFAULT_MARKER) -> DataFrame:
    """Profiles of the CSV members of archives delivered strictly after ``marker``."""
    return archive_profiles(lines.where(F.col("modified_at") > _marker(marker)))


RUNS_LOG = "_runs"


def _runs(spark: SparkSession, out_dir: str):
    try:
        return spark.read.parquet(f"{out_dir.rstrip('/')}/{RUNS_LOG}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # the first run


def append_new_profiles(lines: DataFrame, out_dir: str, marker=None) -> str | None:
    """Incremental profiling into ``out_dir``.

    Profiles the archives delivered after the recorded marker (or ``marker``
    on a first run), writes their profile rows and report lines into a new
    run folder, then records the run and the newest delivery time seen as
    the next marker in an append-only run log. Readers only see runs that
    reached the log, so a run that stops halfway is never half-visible, and
    nothing is overwritten. Returns the new marker, or None when nothing was
    newer.
    """
    spark = lines.sparkSession
    root = out_dir.rstrip("/")
    runs = _runs(spark, root)
    stored = runs.agg(F.max("marker")).first()[0] if runs is not None else None
    since = stored or marker
    newer = lines if since is None else lines.where(F.col("modified_at") > _marker(since))
    newest = newer.agg(F.max("modified_at").alias("m")).first()["m"]
    if newest is None:
        return None
    from quarry.sources.sinks import new_version_id

    run = new_version_id()
    profiles = archive_profiles(newer).cache()
    profiles.write.parquet(f"{root}/run={run}/profiles")
    profile_report(profiles).write.parquet(f"{root}/run={run}/report")
    next_marker = newest.isoformat(sep=" ")
    small_table(spark, [(run, next_marker)], "run string, marker string").coalesce(1) \
        .write.mode("append").parquet(f"{root}/{RUNS_LOG}")
    profiles.unpersist()
    return next_marker


def read_incremental(spark: SparkSession, out_dir: str, part: str = "profiles") -> DataFrame | None:
    """All committed runs' ``profiles`` (or ``report``) rows of an incremental profile folder."""
    runs = _runs(spark, out_dir)
    if runs is None:
        return None
    folders = [f"{out_dir.rstrip('/')}/run={r['run']}/{part}" for r in runs.select("run").distinct().collect()]
    return spark.read.parquet(*folders) if folders else None


def wine_profiles_since(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER,
                        out_dir: str | None = None) -> DataFrame:
    """Profiles of archives delivered after ``marker``, appended to the profile and report
    outputs under ``out_dir``, with the next marker recorded there."""
    lines = wine_lines(spark, tables_dir)
    base = out_dir or run_dir(spark, "wine_incremental")
    append_new_profiles(lines, base, marker)
    return profile_since(lines, marker)


WINE_PROFILES_SINCE_SQL = _WINE_BASE_SQL + """
SELECT p.archive, p.member, idx, feature, is_numeric, n, min, max, mean, stddev FROM p
JOIN (SELECT DISTINCT archive FROM wine_lines WHERE modified_at > TIMESTAMP '2026-03-15 00:00:00') a
  ON p.archive = a.archive
"""


def profile_archive_folder(spark: SparkSession, path: str, report_path: str | None = None,
                           glob: str = "*.zip") -> DataFrame:
    """Profiles every CSV member of every ZIP archive delivered under ``path`` (archives are
    expanded on the executors); writes the Markdown report when ``report_path`` is given."""
    from quarry.sources.files import read_zip_members

    profiles = archive_profiles(read_zip_members(spark, path, glob, root=path))
    if report_path:
        write_profile_report(profile_report(profiles), report_path)
    return profiles
