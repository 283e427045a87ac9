"""Streaming jobs: several micro-batches, a restart with new files, and equality with the batch jobs."""

from __future__ import annotations

import pytest

import os

import duckdb
from quarry.plans.trips import latest_trips, trips
from quarry.streaming import trips as ST
from tests.oracle import assert_same


def _land_trip_chunks(src_dir, landing, parts):
    """Copies the trips table into ``parts`` Parquet files ordered by arrival time."""
    os.makedirs(landing, exist_ok=True)
    con = duckdb.connect()
    src = os.path.join(src_dir, "trips.parquet")
    con.execute(f"CREATE VIEW t AS SELECT *, ntile({parts}) OVER (ORDER BY received_at, trip_id) AS part "
                f"FROM read_parquet('{src}')")
    for p in range(1, parts + 1):
        con.execute(f"COPY (SELECT * EXCLUDE (part) FROM t WHERE part = {p}) "
                    f"TO '{landing}/chunk_{p:03d}.parquet' (FORMAT PARQUET)")
    return [f"{landing}/chunk_{p:03d}.parquet" for p in range(1, parts + 1)]


def test_trip_upsert_survives_restart(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    files = _land_trip_chunks(small_dir, f"{scratch}/all", 6)
    os.makedirs(landing)
    for f in files[:3]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    stream = ST.trip_stream(spark, landing, max_files_per_trigger=1)
    ST.upsert_latest_trips(stream, f"{scratch}/out", f"{scratch}/ck", compact_every=2)
    for f in files[3:]:
        os.link(f, f"{landing}/{os.path.basename(f)}")
    table = ST.upsert_latest_trips(ST.trip_stream(spark, landing, max_files_per_trigger=1),
                                   f"{scratch}/out", f"{scratch}/ck", compact_every=2)
    assert table.snapshots.latest_version(spark) == 5
    assert len(table.changes._folders(spark)) == 6
    final = table.read(spark)
    expected = latest_trips(trips(spark, small_dir))
    assert final.count() == expected.count()
    assert final.exceptAll(expected).count() == 0
    again = ST.upsert_latest_trips(ST.trip_stream(spark, landing), f"{scratch}/out", f"{scratch}/ck")
    assert again.read(spark).exceptAll(expected).count() == 0


def test_day_zone_counts_and_rankings_in_batches(spark, small_dir, scratch):
    landing = f"{scratch}/landing"
    _land_trip_chunks(small_dir, landing, 5)
    counts, rankings, metrics = ST.count_pickups_by_day_zone(
        ST.trip_stream(spark, landing, max_files_per_trigger=1), f"{scratch}/o", f"{scratch}/ck")
    assert_same(counts.read(spark), ST.STREAM_PICKUPS_PER_DAY_ZONE_SQL, small_dir)
    m = metrics.read(spark).groupBy().sum("outside_window", "late", "counted").first()
    total = trips(spark, small_dir).count()
    assert m[0] + m[1] + m[2] == total
    emitted = rankings.read(spark)
    assert emitted.groupBy("day", "rank").count().where("count > 1").count() == 0


def test_stream_queries_match_batch_rules(spark, small_dir, scratch):
    assert_same(ST.stream_top_zones_per_day(spark, small_dir, out_dir=f"{scratch}/a"),
                ST.STREAM_TOP_ZONES_PER_DAY_SQL, small_dir)
    assert_same(ST.stream_hourly_pickups(spark, small_dir, out_dir=f"{scratch}/b"),
                ST.STREAM_HOURLY_PICKUPS_SQL, small_dir)
    assert_same(ST.stream_trip_upsert(spark, small_dir, out_dir=f"{scratch}/c"),
                ST.STREAM_TRIP_UPSERT_SQL, small_dir)


def _write_text_files(rows, folder, key, name_of):
    os.makedirs(folder, exist_ok=True)
    files = {}
    for r in rows:
        files.setdefault(r[key], []).append((r["line_no"], r["line"]))
    paths = []
    for k, lines in sorted(files.items()):
        path = os.path.join(folder, name_of(k))
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(t for _, t in sorted(lines)) + "\n")
        paths.append(path)
    return paths


def test_state_tables_read_each_batch_once_after_replays(spark, scratch):
    from quarry.streaming.state import BatchLog, VersionedTable
    table = VersionedTable(f"{scratch}/t", "k long, n long")
    table.write(spark.createDataFrame([(1, 1)], "k long, n long"), 0)
    table.write(spark.createDataFrame([(1, 2)], "k long, n long"), 1)
    table.write(spark.createDataFrame([(1, 2)], "k long, n long"), 1)  # batch 1 replayed after a failure
    spark.createDataFrame([(9, 9)], "k long, n long").write.parquet(f"{scratch}/t/id=2-partial")  # never logged
    assert table.latest_version(spark) == 1
    assert [tuple(r) for r in table.read(spark).collect()] == [(1, 2)]
    assert [tuple(r) for r in table.read(spark, before=1).collect()] == [(1, 1)]
    log = BatchLog(f"{scratch}/l")
    for batch in (0, 1, 1):
        log.write(spark.createDataFrame([(batch,)], "v long"), batch)
    assert sorted(r["v"] for r in log.read(spark).collect()) == [0, 1]


def test_missing_logged_state_is_an_error(spark, scratch):
    from pyspark.errors import AnalysisException

    from quarry.session import small_table
    from quarry.streaming.state import VersionedTable
    table = VersionedTable(f"{scratch}/state")
    assert table.read(spark) is None
    small_table(spark, [(1, f"{scratch}/gone")], "id long, folder string").write.parquet(f"{scratch}/state/_log")
    with pytest.raises(AnalysisException):
        table.read(spark)
