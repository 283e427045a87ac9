"""Gradebook and account-file jobs: reference SQL, the recorded golden gradebook, and edge cases."""

from __future__ import annotations

import pytest

from quarry.plans import accounts as A
from quarry.plans import gradebook as G
from tests.oracle import assert_same

CASES = [
    (G.grade_records, G.GRADE_RECORDS_SQL),
    (G.gradebook_scorecard, G.GRADEBOOK_SCORECARD_SQL),
    (G.gradebook_extremes, G.GRADEBOOK_EXTREMES_SQL),
    (G.gradebook_status_counts, G.GRADEBOOK_STATUS_COUNTS_SQL),
    (G.gradebook_course_profile, G.GRADEBOOK_COURSE_PROFILE_SQL),
    (G.gradebook_report, G.GRADEBOOK_REPORT_SQL),
    (A.account_records, A.ACCOUNT_RECORDS_SQL),
    (A.shell_user_counts, A.SHELL_USER_COUNTS_SQL),
    (A.account_shells_per_host, A.ACCOUNT_SHELLS_PER_HOST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, job, sql):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d)


def _lines(spark, texts, file="g.csv"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)],
                                 "file string, line_no int, line string")


# A gradebook made up for the test, and its report worked out by hand.
GOLDEN = ["StudentID,Name,Algebra,Biology,Drawing", "201,Mira,71,64,93", "202,Jonas,58,61,49",
          "203,Priya,97,88,91", "204,Teo,80,75,72"]

GOLDEN_REPORT = {
    "card": [
        "|----------|-----------|-------------|------------|",
        "|   Name   |   Total   |   Average   |   Status   |",
        "|----------|-----------|-------------|------------|",
        "| Mira     | 228       | 76.000      | Pass       |",
        "| Jonas    | 168       | 56.000      | Fail       |",
        "| Priya    | 276       | 92.000      | Pass       |",
        "| Teo      | 227       | 75.667      | Pass       |",
        "|----------|-----------|-------------|------------|"],
    "top": ["|-------------|-----------|", "| Top Student | Max Score |",
            "|-------------|-----------|", "| Priya       | 276       |", "|-------------|-----------|"],
    "lowest": ["|----------------|--------------|", "| Lowest Student | Lowest Score |",
               "|----------------|--------------|", "| Jonas          | 168          |",
               "|----------------|--------------|"],
}


def test_golden_gradebook_report(spark):
    lines = _lines(spark, GOLDEN)
    report = G.report_lines(G.scorecard(lines), G.extremes(lines)).collect()
    got = {}
    for r in sorted(report, key=lambda r: r["line_no"]):
        got.setdefault(r["section"], []).append(r["line"])
    assert got == GOLDEN_REPORT


def test_blank_and_junk_scores_count_as_zero_and_later_line_wins(spark):
    # Made-up gradebook lines with deliberately junk scores.
    lines = _lines(spark, ["StudentID,Name,A,B,C", "1,Ann,90,,60", "2,Bo", "1,Ann,300", "2,Bo,85abc,W",
                           "3,Cy,69.9996"])
    card = {r["student_id"]: r for r in G.scorecard(lines).collect()}
    assert card[1]["total"] == 300 and card[1]["n_scores"] == 1
    assert card[2]["total"] == 85 and card[2]["average"] == 42.5 and card[2]["status"] == "Fail"
    assert card[3]["status"] == "Fail"
    ext = {r["which"]: (r["student_id"], r["total"]) for r in G.extremes(lines).collect()}
    assert ext == {"top": (1, 300.0), "lowest": (3, 69.9996)}
    rows = [r["line"] for r in G.report_lines(G.scorecard(lines), G.extremes(lines)).collect()]
    assert "| Cy       | 69        | 70.000      | Fail       |" in rows


def test_no_scores_gives_null_average_and_blank_cells(spark):
    lines = _lines(spark, ["StudentID,Name,A", "7,Solo", "8,Duo,50"])
    card = {r["student_id"]: r for r in G.scorecard(lines).collect()}
    assert card[7]["total"] == 0 and card[7]["average"] is None and card[7]["status"] is None
    rows = [r["line"] for r in G.report_lines(G.scorecard(lines), G.extremes(lines)).collect()]
    assert "| Solo     | 0         |             |            |" in rows


def test_report_numbering_spans_blocks(spark):
    from quarry.operators.aggregates import number_rows
    df = spark.range(0, 5000).selectExpr("id * 7 AS k")
    got = number_rows(df, "k", rows_per_block=300).orderBy("k").collect()
    assert [r["line_no"] for r in got] == list(range(1, 5001))


def test_account_lines_ragged_and_comments(spark):
    # Account-file lines made up for the test (no real accounts or hosts).
    rows = [("h1", 1, "# comment"), ("h1", 2, ""), ("h1", 3, "a:x:1:1:A, Room 1:/home/a:/bin/bash  "),
            ("h1", 4, "b:x:2:2::/home/b:"), ("h1", 5, "c:x:3:3:C:/home/c"), ("h2", 1, "d:x:zz:4:D:/d:/usr/bin/bash")]
    lines = spark.createDataFrame(rows, "host string, line_no int, line string")
    rec = {(r["host"], r["line_no"]): r for r in A.account_entries(lines).collect()}
    assert set(rec) == {("h1", 3), ("h1", 4), ("h1", 5), ("h2", 1)}
    assert rec[("h1", 3)]["shell"] == "/bin/bash" and rec[("h1", 5)]["shell"] is None
    assert rec[("h2", 1)]["uid"] is None and rec[("h1", 4)]["n_fields"] == 7
    counts = {r["shell"]: r["users"] for r in A.shell_counts(lines).collect()}
    assert counts == {"/bin/bash": 1, "": 1, "/usr/bin/bash": 1}


def test_global_row_number_over_range_partitions(spark):
    from pyspark.sql import functions as F

    from quarry.operators.aggregates import global_row_number
    df = spark.range(0, 20000).select((F.col("id") % 97).alias("n"), F.col("id").alias("k"))
    got = global_row_number(df, [F.col("n").desc(), F.col("k").asc()], small_limit=10, rows_per_partition=1500)
    rows = got.collect()
    expected = sorted(((r["n"], r["k"]) for r in rows), key=lambda t: (-t[0], t[1]))
    assert [(r["n"], r["k"]) for r in sorted(rows, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in rows) == list(range(1, 20001))
