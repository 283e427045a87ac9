"""Gradebook jobs over raw gradebook CSV lines (``grade_lines``).

Line 1 of every file is its header (``StudentID,Name,`` then course codes).
Data lines are split on every comma; field 1 is the student id, field 2 the
name as written, and every later field a score read as its leading decimal
number (``'85abc'`` is 85, blank or ``'W'`` is 0) that still counts toward
the average. When an id appears again, the later line (by file, then line
number) replaces the earlier one; the top and lowest lines are taken over
all lines, replaced ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.rows import printf, row_average, row_total, threshold_label, truncated_long
from quarry.functions.text import decimal_regex, leading_number, parse_long, split_fields
from quarry.operators.aggregates import extreme_rows, latest_per_key, moments, number_rows
from quarry.session import run_dir, small_table
from quarry.sources.files import content_lines
from quarry.sources.tables import GRADE_LINES_SCHEMA, read_table, table_path

PASS_MARK = 70.0

# Fixed-width report frame: rule and title lines of each section.
CARD_RULE = "|----------|-----------|-------------|------------|"
CARD_TITLE = "|   Name   |   Total   |   Average   |   Status   |"
CARD_ROW = "| %-8s | %-9d | %-11s | %-10s |"
TOP_RULE = "|-------------|-----------|"
TOP_TITLE = "| Top Student | Max Score |"
TOP_ROW = "| %-11s | %-9d |"
LOW_RULE = "|----------------|--------------|"
LOW_TITLE = "| Lowest Student | Lowest Score |"
LOW_ROW = "| %-14s | %-12d |"


def grade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw gradebook lines, read with their declared schema."""
    return read_table(spark, tables_dir, "grade_lines", GRADE_LINES_SCHEMA)


def parse_grade_lines(lines: DataFrame) -> DataFrame:
    """Data lines (not line 1, not blank) as ``file, line_no, student_id, name, raw_scores, scores``."""
    data = lines.where((F.col("line_no") != 1) & (F.trim("line") != ""))
    f = split_fields("line", ",")
    raw = F.filter(f, lambda x, i: i >= 2)
    return data.select(
        "file", "line_no",
        parse_long(F.get(f, 0)).alias("student_id"),
        F.get(f, 1).alias("name"),
        raw.alias("raw_scores"),
        F.transform(raw, lambda x: leading_number(x)).alias("scores"))


def grade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line split into id, name and its variable-length score lists."""
    return parse_grade_lines(grade_lines(spark, tables_dir))


GRADE_RECORDS_SQL = """
WITH f AS (SELECT file, line_no, string_split(line, ',') AS f FROM grade_lines
           WHERE line_no <> 1 AND trim(line) <> '')
SELECT file, line_no,
       CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS student_id,
       f[2] AS name, f[3:] AS raw_scores,
       list_transform(f[3:], lambda x: coalesce(TRY_CAST(NULLIF(regexp_extract(trim(x),
           '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)', 0), '') AS DOUBLE), 0.0)) AS scores
FROM f
"""


def score_lines(lines: DataFrame) -> DataFrame:
    """Data lines with a valid id, and their score count, total, average and status."""
    rec = parse_grade_lines(lines).where(F.col("student_id").isNotNull())
    return (rec.withColumn("n_scores", F.size("scores").cast("int"))
            .withColumn("total", row_total("scores"))
            .withColumn("average", row_average("scores"))
            .withColumn("status", threshold_label("average", PASS_MARK)))


def scorecard(lines: DataFrame) -> DataFrame:
    """One row per student id from its last line: ``student_id, name, n_scores, total, average,
    status, file``."""
    scored = score_lines(lines).select("student_id", "file", "line_no", "name", "n_scores", "total",
                                       "average", "status")
    return latest_per_key(scored, "student_id", ["file", "line_no"]).drop("line_no")


def gradebook_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, average and Pass/Fail per student; a later line for an id replaces an earlier one."""
    return scorecard(grade_lines(spark, tables_dir)).select(
        "student_id", "name", "n_scores", "total", "average", "status")


_SCORED_SQL = f"""
WITH r AS ({GRADE_RECORDS_SQL}),
s AS (SELECT *, CAST(len(scores) AS INTEGER) AS n_scores,
             list_sum(scores) AS total0,
             CASE WHEN len(scores) > 0 THEN list_sum(scores) / len(scores) END AS average
      FROM r WHERE student_id IS NOT NULL),
c AS (SELECT *, coalesce(total0, 0.0) AS total,
             CASE WHEN average >= 70 THEN 'Pass' WHEN average < 70 THEN 'Fail' END AS status FROM s)
"""

GRADEBOOK_SCORECARD_SQL = _SCORED_SQL + """
SELECT student_id, name, n_scores, total, average, status FROM c
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY file DESC, line_no DESC) = 1
"""


def extremes(lines: DataFrame) -> DataFrame:
    """The line with the highest total and the line with the lowest total (earliest line wins a tie),
    over every scored line."""
    scored = score_lines(lines).where(F.col("n_scores") > 0)
    return extreme_rows(scored, "total", ["student_id", "name", "total"], ["file", "line_no"])


def gradebook_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``which`` = 'top' / 'lowest' with the student id, name and total of that line."""
    return extremes(grade_lines(spark, tables_dir))


GRADEBOOK_EXTREMES_SQL = _SCORED_SQL + """
SELECT * FROM (
  (SELECT 'top' AS which, student_id, name, total FROM c WHERE n_scores > 0
   ORDER BY total DESC, file, line_no LIMIT 1)
  UNION ALL
  (SELECT 'lowest' AS which, student_id, name, total FROM c WHERE n_scores > 0
   ORDER BY total ASC, file, line_no LIMIT 1))
"""


def _frame(section: str, lines: list[tuple[int, str]]):
    return [(section, n, text) for n, text in lines]


def report_lines(card: DataFrame, extremes_df: DataFrame) -> DataFrame:
    """The fixed-width report as ``section, line_no, line``.

    Students are listed by id. Averages print with three decimals from the
    unrounded value, totals truncated toward zero; a student without scores
    prints blank average and status cells. Long names widen their cell.
    The two extreme lines (at most two rows) are formatted on the driver.
    """
    spark = card.sparkSession
    n = card.count()
    avg_cell = F.when(F.col("average").isNotNull(), F.format_string("%.3f", F.col("average"))) \
        .otherwise(F.lit(""))
    rows = number_rows(card, "student_id", "_rn", count=n).select(
        F.lit("card").alias("section"), (F.col("_rn") + 3).cast("int").alias("line_no"),
        printf(CARD_ROW, F.coalesce("name", F.lit("")), truncated_long("total"), avg_cell,
               F.coalesce("status", F.lit(""))).alias("line"))
    ext = {r["which"]: r for r in extremes_df.collect()}
    fixed = _frame("card", [(1, CARD_RULE), (2, CARD_TITLE), (3, CARD_RULE), (n + 4, CARD_RULE)])
    for section, rule, title, row in (("top", TOP_RULE, TOP_TITLE, TOP_ROW),
                                      ("lowest", LOW_RULE, LOW_TITLE, LOW_ROW)):
        body = [(1, rule), (2, title), (3, rule)]
        if section in ext:
            r = ext[section]
            body.append((4, row % (r["name"] or "", int(r["total"]))))
        body.append((len(body) + 1, rule))
        fixed += _frame(section, body)
    frame = small_table(spark, fixed, "section string, line_no int, line string")
    return frame.unionByName(rows)


SECTION_ORDER = ("card", "top", "lowest")


def write_report(report: DataFrame, path: str, single_file: bool = True) -> None:
    """Writes the report lines as one ordered text output (sections in order, then line numbers);
    replaces ``path``."""
    from quarry.sources.sinks import write_lines
    order = F.array_position(F.array(*[F.lit(s) for s in SECTION_ORDER]), F.col("section"))
    write_lines(report, path, [order, F.col("line_no")], single_file=single_file)


def gradebook_report(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The fixed-width report of all students, the top student and the lowest student; also
    written as one ordered text output, whose part files follow each other by name."""
    lines = grade_lines(spark, tables_dir)
    report = report_lines(scorecard(lines).cache(), extremes(lines)).cache()
    write_report(report, out_path or run_dir(spark, "gradebook_report"), single_file=False)
    return report


def gradebook_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file of the winning lines: students, passed, failed and students without scores."""
    card = scorecard(grade_lines(spark, tables_dir))
    return card.groupBy("file").agg(
        F.count(F.lit(1)).alias("students"),
        F.count(F.when(F.col("status") == "Pass", 1)).alias("passed"),
        F.count(F.when(F.col("status") == "Fail", 1)).alias("failed"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("no_scores"))


GRADEBOOK_STATUS_COUNTS_SQL = _SCORED_SQL + """
, w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY file DESC, line_no DESC) = 1)
SELECT file, count(*) AS students, count(*) FILTER (WHERE status = 'Pass') AS passed,
       count(*) FILTER (WHERE status = 'Fail') AS failed, count(*) FILTER (WHERE status IS NULL) AS no_scores
FROM w GROUP BY file
"""


def course_profile(lines: DataFrame) -> DataFrame:
    """Per file and course column (header position 3 on): n, min, max, mean and population stddev of
    the winning lines' scores that are plain decimal numbers."""
    scored = score_lines(lines).select("student_id", "file", "line_no", "raw_scores")
    winners = latest_per_key(scored, "student_id", ["file", "line_no"])
    cells = winners.select("file", F.posexplode("raw_scores").alias("_pos", "raw")) \
        .select("file", (F.col("_pos") + 3).cast("int").alias("idx"), "raw")
    t = F.trim(F.col("raw"))
    value = F.when(t.rlike(decimal_regex(signed=False)), t.try_cast("double"))
    stats = cells.groupBy("file", "idx").agg(*moments(value))
    headers = (lines.where(F.col("line_no") == 1)
               .select("file", F.posexplode(split_fields("line", ",")).alias("_pos", "course"))
               .where(F.col("_pos") >= 2)
               .select("file", (F.col("_pos") + 1).cast("int").alias("idx"), "course"))
    return (headers.join(stats, ["file", "idx"], "left")
            .select("file", "idx", "course", F.coalesce("n", F.lit(0).cast("long")).alias("n"),
                    "min", "max", "mean", "stddev"))


def gradebook_course_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score statistics per gradebook file and course column over the winning line of every id."""
    return course_profile(grade_lines(spark, tables_dir))


GRADEBOOK_COURSE_PROFILE_SQL = _SCORED_SQL + """
, w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY file DESC, line_no DESC) = 1),
cells AS (SELECT file, CAST(i + 2 AS INTEGER) AS idx, trim(raw_scores[i]) AS t
          FROM w, range(1, 1000) r(i) WHERE i <= len(raw_scores)),
v AS (SELECT file, idx, CASE WHEN regexp_full_match(t, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(t AS DOUBLE) END AS v
      FROM cells),
st AS (SELECT file, idx, count(v) AS n, min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_pop(v) AS stddev
       FROM v GROUP BY 1, 2),
h AS (SELECT file, CAST(i AS INTEGER) AS idx, string_split(line, ',')[i] AS course
      FROM grade_lines, range(3, 1000) r(i) WHERE line_no = 1 AND i <= len(string_split(line, ',')))
SELECT h.file, h.idx, h.course, coalesce(st.n, 0) AS n, st.min, st.max, st.mean, st.stddev
FROM h LEFT JOIN st USING (file, idx)
"""


GRADEBOOK_REPORT_SQL = _SCORED_SQL + """
, w AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY file DESC, line_no DESC) = 1),
n AS (SELECT count(*) AS n FROM w),
t AS (SELECT name, total FROM c WHERE n_scores > 0 ORDER BY total DESC, file, line_no LIMIT 1),
l AS (SELECT name, total FROM c WHERE n_scores > 0 ORDER BY total ASC, file, line_no LIMIT 1),
rows AS (
  SELECT 'card' AS section, 1 AS line_no, '|----------|-----------|-------------|------------|' AS line
  UNION ALL SELECT 'card', 2, '|   Name   |   Total   |   Average   |   Status   |'
  UNION ALL SELECT 'card', 3, '|----------|-----------|-------------|------------|'
  UNION ALL SELECT 'card', CAST(row_number() OVER (ORDER BY student_id) + 3 AS INTEGER),
         printf('| %-8s | %-9d | %-11s | %-10s |', coalesce(name, ''), CAST(trunc(total) AS BIGINT),
                CASE WHEN average IS NULL THEN '' ELSE printf('%.3f', average) END, coalesce(status, ''))
         FROM w
  UNION ALL SELECT 'card', CAST(n + 4 AS INTEGER), '|----------|-----------|-------------|------------|' FROM n
  UNION ALL SELECT 'top', 1, '|-------------|-----------|'
  UNION ALL SELECT 'top', 2, '| Top Student | Max Score |'
  UNION ALL SELECT 'top', 3, '|-------------|-----------|'
  UNION ALL SELECT 'top', 4, printf('| %-11s | %-9d |', coalesce(name, ''), CAST(trunc(total) AS BIGINT)) FROM t
  UNION ALL SELECT 'top', CAST(4 + (SELECT count(*) FROM t) AS INTEGER), '|-------------|-----------|'
  UNION ALL SELECT 'lowest', 1, '|----------------|--------------|'
  UNION ALL SELECT 'lowest', 2, '| Lowest Student | Lowest Score |'
  UNION ALL SELECT 'lowest', 3, '|----------------|--------------|'
  UNION ALL SELECT 'lowest', 4, printf('| %-14s | %-12d |', coalesce(name, ''), CAST(trunc(total) AS BIGINT)) FROM l
  UNION ALL SELECT 'lowest', CAST(4 + (SELECT count(*) FROM l) AS INTEGER), '|----------------|--------------|')
SELECT section, CAST(line_no AS INTEGER) AS line_no, line FROM rows
"""


def course_standing(lines: DataFrame) -> DataFrame:
    """Where each student stands in each course among all files: ``course, student_id, name, score, rank, students, share_below``.

    A student's last line counts, under the header of its own file; of a repeated course name the first column.
    Equal scores share a rank. Ranks come from running counts over each course's distinct
    scores, so no task sorts all students of a large course.
    """
    courses = (lines.where(F.col("line_no") == 1)
               .select("file", F.posexplode(split_fields("line", ",")).alias("_pos", "course"))
               .where("_pos >= 2").groupBy("file", "course").agg(F.min("_pos").alias("_pos")))
    students = parse_grade_lines(lines).where("student_id IS NOT NULL").select("student_id", "file", "line_no", "name", "raw_scores")
    text = F.trim("raw")
    scores = (latest_per_key(students, "student_id", ["file", "line_no"])
              .select("file", "student_id", "name", F.posexplode("raw_scores").alias("_at", "raw"))
              .where(text.rlike(decimal_regex(signed=False)))
              .select("file", (F.col("_at") + 2).alias("_pos"), "student_id", "name", text.try_cast("double").alias("score"))
              .join(courses, ["file", "_pos"]))
    by_score = Window.partitionBy("course").orderBy("score")
    places = scores.groupBy("course", "score").agg(F.count("*").alias("_same")).select(
        "course", "score", "_same", F.sum("_same").over(by_score).alias("_up_to"),
        F.sum("_same").over(Window.partitionBy("course")).alias("students"))
    return scores.join(places, ["course", "score"]).select(
        "course", "student_id", "name", "score", (F.col("students") - F.col("_up_to") + 1).alias("rank"), "students",
        ((F.col("_up_to") - F.col("_same")) / F.col("students")).alias("share_below"))


def gradebook_course_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every student's place in each course, over all delivered gradebook files."""
    files = spark.read.parquet(table_path(tables_dir, "gradebook_files"))
    return course_standing(content_lines(files).withColumnRenamed("path", "file"))
