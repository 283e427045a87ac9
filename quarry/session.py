"""Session and shared-folder helpers.

Jobs that persist intermediate tables, models or streaming checkpoints put
them under the shared folder the cluster names in ``spark.checkpoint.dir``.
That folder is read from the session; it is never replaced by a
machine-local default here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_spark(app_name: str = "quarry", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution switched on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or a directory set with
    ``SparkContext.setCheckpointDir``). Raises when neither is set, because a
    machine-local fallback would break on a multi-node cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/quarry-runs/{name}/{uuid.uuid4().hex}"


def _columns(schema) -> list[tuple[str, str]]:
    from pyspark.sql import types as T

    if isinstance(schema, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]
    out = []
    for part in schema.split(","):
        name, kind = part.strip().split(" ", 1)
        out.append((name.strip("`"), kind.strip()))
    return out


def small_table(spark: SparkSession, rows, schema):
    """A handful of literal rows as a DataFrame built on the JVM side.

    Unlike ``createDataFrame`` on a Python list, this starts no Python
    worker; dates and timestamps go through ISO text, so no time zone is
    applied. ``schema`` is a ``StructType`` or ``"name type, ..."`` text.
    """
    import datetime as _dt

    from pyspark.sql import functions as F

    cols = _columns(schema)

    def lit(value, kind):
        if isinstance(value, (_dt.datetime, _dt.date)):
            value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
        return F.lit(value).cast(kind)

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(k).alias(n) for n, k in cols])
    structs = [F.struct(*[lit(v, k).alias(n) for v, (n, k) in zip(row, cols)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
