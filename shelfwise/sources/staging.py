"""Intermediate tables written once and read back.

A job that reads the same derived table several times (the clean ratings feed
codes, model fitting, history and candidates) writes it once as Parquet under
the shared folder.  Later reads scan only the columns they need, the lineage is
cut (a lost executor recomputes from the written files, not from the raw
dumps), and nothing relies on executor-local storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ..session import shared_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shelfwise/staging/{uuid.uuid4().hex}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
