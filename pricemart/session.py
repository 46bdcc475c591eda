"""Session settings the jobs rely on, and where jobs put the files they write."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints: the session's checkpoint dir.

    On a cluster this must be set to a folder every executor can reach; an
    unset value is an error there. Only in a local session does a fresh local
    folder stand in when it is unset.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="pricemart-")
        log.warning("%s is unset; using local folder %s", CHECKPOINT_CONF, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
        # Spark appends a fresh sub-folder; keep using the one it made.
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the work root for one job run."""
    return os.path.join(work_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def table_name_for(label: str) -> str:
    """A unique catalog table name for a job run."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the work root and return it read back.

    This cuts the lineage (a lost executor never recomputes the upstream
    plan) with a single computation of ``df``; ``Dataset.checkpoint`` would
    compute it twice unless it were also cached.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    # The schema is known: reading it back needs no footer inference.
    return df.sparkSession.read.schema(df.schema).parquet(path)
