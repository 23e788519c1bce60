"""Spark session defaults and the shared folder that jobs write into.

Jobs that materialise tables (the jobs and claims tables, reports, models)
write them below a run folder.  The run folder lives inside the shared folder
the cluster names in ``spark.checkpoint.dir`` unless the caller passes an
explicit output path, so that every executor can read what another wrote and
lineage can be cut without a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "skiplens", conf: dict | None = None) -> SparkSession:
    """Build (or fetch) a session with the settings the jobs assume.

    Adaptive execution is on so Spark can coalesce small shuffle partitions,
    split skewed join partitions and switch to a broadcast join once the
    runtime size of a side is known to be small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only for local sessions.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a local session without one gets a fresh temporary folder, since local
    mode has a single machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skiplens-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder every executor can reach "
        "or pass an explicit output path"
    )


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, for steps that read it several times."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of a job, below the checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark).rstrip('/')}/skiplens-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
