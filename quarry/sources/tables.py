"""Parquet tables of a warehouse folder and their declared schemas.

Reading with a declared schema skips schema inference and fails fast on a
delivery whose columns changed type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("vendorid", T.IntegerType()),
    T.StructField("pickup_at", T.TimestampNTZType()),
    T.StructField("dropoff_at", T.TimestampNTZType()),
    T.StructField("passenger_count", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("ratecodeid", T.IntegerType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("pulocationid", T.IntegerType()),
    T.StructField("dolocationid", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Car ratings: an id and seven categorical string columns.
CAR_RATINGS_SCHEMA = T.StructType(
    [T.StructField("rating_id", T.LongType())]
    + [T.StructField(c, T.StringType())
       for c in ("buying", "maint", "doors", "persons", "lug_boot", "safety", "class")])

TRIP_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

GRADE_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ACCOUNT_LINES_SCHEMA = T.StructType([
    T.StructField("host", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

WINE_LINES_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("member", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "car_ratings": CAR_RATINGS_SCHEMA,
    "trip_lines": TRIP_LINES_SCHEMA,
    "grade_lines": GRADE_LINES_SCHEMA,
    "account_lines": ACCOUNT_LINES_SCHEMA,
    "wine_lines": WINE_LINES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A table of the warehouse folder, read with its declared schema when one is known."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))
