"""Wine archive jobs against reference SQL, plus report layout and pooling edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.plans import wine as W
from tests.oracle import assert_same

CASES = [
    (W.wine_archive_profiles, W.WINE_ARCHIVE_PROFILES_SQL),
    (W.wine_feature_index, W.WINE_FEATURE_INDEX_SQL),
    (W.detect_numeric_wine_columns, W.DETECT_NUMERIC_WINE_COLUMNS_SQL),
    (W.latest_wine_delivery, W.LATEST_WINE_DELIVERY_SQL),
    (W.wine_members_since, W.WINE_MEMBERS_SINCE_SQL),
    (W.wine_profile_latest_delivery, W.WINE_PROFILE_LATEST_DELIVERY_SQL),
    (W.wine_member_pooled_profile, W.WINE_MEMBER_POOLED_PROFILE_SQL),
    (W.wine_profiles_since, W.WINE_PROFILES_SINCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, which, job, sql):
    d = small_dir if which == "small" else odd_dir
    assert_same(job(spark, d), sql, d, places=5)


def _members(spark, members):
    rows = []
    for (archive, when, member), lines in members.items():
        rows += [(archive, when, member, i + 1, t) for i, t in enumerate(lines)]
    return spark.createDataFrame(rows, "archive string, modified_at timestamp_ntz, member string, "
                                       "line_no int, line string")


T1 = dt.datetime(2026, 3, 10)
T2 = dt.datetime(2026, 3, 20)


def test_report_layout_and_numeric_rules(spark):
    # Made-up lab member lines with deliberately malformed values.
    lines = _members(spark, {
        ("a.zip", T1, "x.csv"): ['"fixed acidity";"pH";"batch code";"long column name here"',
                                 "2;-1;B7;1.2.3", "4;3;B8;", "4;NA;B9;", "", "4;1e1;C1;"],
        ("a.zip", T1, "x.names"): ["notes"],
    })
    report = sorted((r["line_no"], r["line"]) for r in W.profile_report(W.archive_profiles(lines)).collect())
    assert [t for _, t in report] == [
        "", "# Feature Summary for x.csv", "", "## Feature Index and Names",
        "1. fixed acidity", "2. pH", "3. batch code", "4. long column name here", "",
        "## Statistics (Numerical Features)",
        "| Index | Feature           | Min  | Max  | Mean  | StdDev |",
        "|-------|-------------------|------|------|-------|--------|",
        "| 1     | fixed acidity     | 2.00 | 4.00 | 3.500 | 0.866  |",
        "pH is not numeric",
        "batch code is not numeric",
    ]
    flags = {r["idx"]: (r["numeric_first_row"], r["numeric_all_rows"]) for r in W.numeric_columns(lines).collect()}
    assert flags == {1: (True, True), 2: (False, False), 3: (False, False), 4: (True, False)}


def test_pooled_profile_matches_columns_by_name(spark):
    lines = _members(spark, {
        ("a.zip", T1, "r.csv"): ["a;b", "1;10", "3;30"],
        ("b.zip", T2, "r.csv"): ["b;a", "20;5", "40;7"],
    })
    got = {r["feature"]: r for r in W.pooled_profile(lines).collect()}
    assert got["a"]["n"] == 4 and got["a"]["mean"] == pytest.approx(4.0)
    assert got["a"]["stddev"] == pytest.approx((sum((x - 4) ** 2 for x in (1, 3, 5, 7)) / 4) ** 0.5)
    assert got["b"]["min"] == 10 and got["b"]["max"] == 40 and got["b"]["archives"] == 2


def test_latest_delivery_ties_and_empty(spark):
    lines = _members(spark, {("b.zip", T2, "r.csv"): ["a", "1"], ("a.zip", T2, "r.csv"): ["a", "2"],
                             ("c.zip", T1, "r.csv"): ["a", "3"]})
    assert W.latest_delivery(lines).first()["archive"] == "a.zip"
    with pytest.raises(ValueError):
        W.latest_delivery(lines.where("false"))


def test_incremental_profiles_append_and_record_marker(spark, scratch):
    lines = _members(spark, {("a.zip", T1, "r.csv"): ["a", "1"], ("b.zip", T2, "r.csv"): ["a", "2"]})
    base = f"{scratch}/inc"
    marker = W.append_new_profiles(lines, base, "2026-03-15 00:00:00")
    assert marker == "2026-03-20 00:00:00"
    assert {r["archive"] for r in W.read_incremental(spark, base).collect()} == {"b.zip"}
    later = lines.unionByName(_members(spark, {("c.zip", dt.datetime(2026, 3, 25), "r.csv"): ["a", "9"]}))
    W.append_new_profiles(later, base)
    assert sorted(r["archive"] for r in W.read_incremental(spark, base).collect()) == ["b.zip", "c.zip"]
    assert W.append_new_profiles(later, base) is None
    assert W.read_incremental(spark, base, "report").count() > 0
