from tests.oracle import assert_same

from quarry.plans import trips
from quarry.streaming.trips import STREAM_TOP_ZONES_PER_DAY_SQL, stream_top_zones_per_day


def test_restated_revenue(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same(trips.daily_revenue_restatement(spark, folder), trips.DAILY_REVENUE_RESTATEMENT_SQL, folder)


def test_top_zones_of_unordered_part_files(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/trips.parquet").repartition(3, "trip_id").write.parquet(f"{tmp_path}/trips.parquet")
    got = stream_top_zones_per_day(spark, str(tmp_path), out_dir=f"{tmp_path}/out", max_files_per_trigger=1)
    assert_same(got, STREAM_TOP_ZONES_PER_DAY_SQL, small_dir)
