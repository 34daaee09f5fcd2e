"""Session settings and output locations shared by all jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.gridcast.output.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    All feeds store UTC instants as zone-less timestamps; calendar fields,
    text parsing and hour arithmetic must all read them as UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write.

    ``spark.gridcast.output.dir`` wins when set; otherwise the jobs write
    below the cluster's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster names as a shared, durable location.  There is no fallback to a
    machine-local folder: a session with neither setting is refused.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get(
            "spark.checkpoint.dir", None
        )
        if root:
            root = root.rstrip("/") + "/gridcast-output"
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.gridcast.output.dir or spark.checkpoint.dir"
        )
    return root.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"
