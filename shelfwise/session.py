"""Session settings and the shared working folder.

Jobs never create their own session: callers pass one in.  ``build_session`` is a
convenience for scripts and tests that sets the options every job relies on
(UTC time zone, adaptive execution with skew-join splitting, no web UI).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Options the jobs are written against.  Adaptive execution re-plans joins from
# runtime sizes and splits skewed join partitions (one reader holds a large share
# of all ratings); UTC makes hour and day buckets of timestamps unambiguous.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the options above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root folder for job outputs and lineage cuts, on storage every executor sees.

    It is the folder named by ``spark.checkpoint.dir``; when the session names
    none, the SQL warehouse folder (where managed tables live) is used instead, in
    local mode only: on a cluster it may lie on the driver's own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # getCheckpointDir returns <dir>/<application uuid>; keep the shared parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that every executor shares")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` and ALS lineage cuts usable.

    Keeps the session's checkpoint folder when one is set; otherwise points it at
    a folder under :func:`shared_dir`.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = shared_dir(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()


# Version of the output folder layout; a change in how jobs lay out their
# output or stream state moves them to a fresh folder instead of resuming an
# incompatible one.
LAYOUT_VERSION = "v5"


OUTPUT_DIR_CONF = "spark.shelfwise.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish their tables and keep stream checkpoints.

    The session setting ``spark.shelfwise.output.dir`` when given, otherwise the
    shared folder (:func:`shared_dir`).  Lineage cuts always use the shared
    checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else shared_dir(spark)


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Stable output folder of one job over one input folder.

    Reruns over the same input land in the same folder, so a rerun publishes a
    new version beside the old one (see ``sources.published``) and a stream
    resumes from its checkpoint.
    """
    path = os.path.normpath(data_dir)
    digest = hashlib.sha1(path.encode("utf-8")).hexdigest()[:10]
    tag = f"{os.path.basename(path) or 'data'}-{digest}"
    return f"{output_root(spark)}/shelfwise-{LAYOUT_VERSION}/{job}/{tag}"
