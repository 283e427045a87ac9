"""Wine measurements compared: with each other over all archives, and each delivery with the one before.

Values are matched by the header name of their own file, so members whose
columns come in another order compare correctly. If a header repeats a name,
its first column counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import decimal_regex, split_fields
from quarry.operators.joins import join_small
from quarry.operators.profiling import header_names
from quarry.plans.deliveries import expand_wine_archives
from quarry.plans.wine import (MEMBER_KEYS, SEP, archive_profiles, csv_members, latest_delivery, profile_report, wine_lines,
                               write_profile_report)
from quarry.session import run_dir


def named_values(lines: DataFrame) -> DataFrame:
    """Per data line of every CSV member its file, the file's ``columns`` (feature, idx) and the ``values`` that count.

    ``values`` has (feature, value) by feature name; blank and junk cells are
    left out. Files are joined with their own header, one row each.
    """
    members = csv_members(lines)
    headers = (header_names(members, MEMBER_KEYS, SEP).groupBy(*MEMBER_KEYS, "feature").agg(F.min("idx").alias("idx"))
               .groupBy(*MEMBER_KEYS).agg(F.sort_array(F.collect_list(F.struct("feature", "idx"))).alias("columns")))
    data = members.where((F.col("line_no") > 1) & (F.trim("line") != "")).select(
        *MEMBER_KEYS, F.transform(split_fields("line", SEP), lambda cell: F.trim(cell)).alias("cells"))

    def value(column: Column) -> Column:
        cell = F.get("cells", column["idx"] - 1)
        return F.struct(column["feature"].alias("feature"), F.when(
            cell.rlike(decimal_regex(True, True)), cell.try_cast("double")).alias("value"))

    return join_small(data, headers, MEMBER_KEYS).select(*MEMBER_KEYS, F.filter(
        F.transform("columns", value), lambda v: v["value"].isNotNull()).alias("values"))


def feature_correlations(lines: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of features per member name: ``member, feature_a, feature_b, n, correlation``.

    Only lines on which both features have a value count, and pairs with two such lines at least have a row. The
    co-moments are merged from partial ones of every task, so large offsets don't cancel and no group is gathered.
    A feature with a single distinct value on these lines has no correlation.
    """
    later = F.transform("values", lambda a, i: F.transform(
        F.slice("values", i + 2, F.size("values")), lambda b: F.struct(
            a["feature"].alias("feature_a"), b["feature"].alias("feature_b"), a["value"].alias("a"), b["value"].alias("b"))))
    pairs = named_values(lines).select("member", F.inline(F.flatten(later)))
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    return pairs.groupBy("member", "feature_a", "feature_b").agg(
        F.count("*").alias("n"), F.when(varied, correlation).alias("correlation")).where("n > 1")


def wine_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every pair of wine measurements, quality included, goes together over all archives."""
    return feature_correlations(wine_lines(spark, tables_dir))


WINE_FEATURE_CORRELATIONS_SQL = """
WITH m AS (SELECT *, string_split(line, ';') AS f FROM wine_lines WHERE ends_with(member, '.csv')),
h AS (SELECT archive, member, replace(f[i], '"', '') AS feature, min(i) AS i
      FROM m, range(1, 1000) r(i) WHERE line_no = 1 AND i <= len(f) GROUP BY 1, 2, 3),
v AS (SELECT m.archive, m.member, m.line_no, h.feature, CAST(trim(f[h.i]) AS DOUBLE) AS v
      FROM m JOIN h USING (archive, member)
      WHERE line_no > 1 AND trim(line) <> ''
        AND regexp_full_match(trim(f[h.i]), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT a.member, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM v a JOIN v b ON a.archive = b.archive AND a.member = b.member AND a.line_no = b.line_no AND a.feature < b.feature
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def delivery_drift(lines: DataFrame) -> DataFrame:
    """Each feature of each CSV member against the delivery before: ``archive, member, feature, change, mean, previous_mean, shift``.

    Deliveries of a member go by time, then path; its first one has no rows.
    ``change`` is added, removed, moved (another position) or same. ``shift``
    is the difference of the means in standard deviations of the previous values.
    """
    members = csv_members(lines)
    measured = named_values(lines).select(*MEMBER_KEYS, F.inline("values")).groupBy(*MEMBER_KEYS, "feature").agg(
        F.avg("value").alias("mean"), F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias("stddev"))
    features = header_names(members, MEMBER_KEYS, SEP).groupBy(*MEMBER_KEYS, "feature").agg(F.min("idx").alias("idx")).join(
        measured, [*MEMBER_KEYS, "feature"], "left").cache()
    # One row for each file; the window orders these, not their lines.
    before = F.lag("archive").over(Window.partitionBy("member").orderBy("modified_at", "archive"))
    pairs = members.groupBy(*MEMBER_KEYS).agg(F.max("modified_at").alias("modified_at")).withColumn("before", before).where(
        "before IS NOT NULL").select(*MEMBER_KEYS, "before")

    now = pairs.join(features, MEMBER_KEYS).select(*MEMBER_KEYS, "feature", "idx", "mean")
    previous = pairs.join(features.withColumnRenamed("archive", "before"), ["before", "member"]).select(
        *MEMBER_KEYS, "feature", F.col("idx").alias("previous_idx"), F.col("mean").alias("previous_mean"), "stddev")
    change = (F.when(F.col("previous_idx").isNull(), "added").when(F.col("idx").isNull(), "removed")
              .when(F.col("idx") != F.col("previous_idx"), "moved").otherwise("same"))
    return now.join(previous, [*MEMBER_KEYS, "feature"], "full").select(
        *MEMBER_KEYS, "feature", change.alias("change"), "mean", "previous_mean",
        ((F.col("mean") - F.col("previous_mean")) / F.col("stddev")).alias("shift"))


def wine_delivery_drift(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How columns and means of every delivered CSV member changed since the delivery before.

    Unreadable archives are set aside under ``out_dir``, where the Markdown
    summary of the newest readable one is written too.
    """
    out_dir = out_dir or run_dir(spark, "wine_delivery_drift")
    lines, _ = expand_wine_archives(spark, tables_dir, out_dir)
    if not lines.isEmpty():
        newest = latest_delivery(lines).first()["archive"]
        write_profile_report(profile_report(archive_profiles(lines.where(F.col("archive") == newest))), f"{out_dir}/newest_summary")
    return delivery_drift(lines)
