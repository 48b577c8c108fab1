"""Session settings and the shared work folder.

The library never picks a machine-local folder: everything it writes goes
under the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# SQL settings the jobs rely on.  Adaptive execution re-plans joins from the
# measured size of each shuffle (broadcasting a side only once it is known to
# be small) and splits skewed partitions such as a hot plate's.  A task that writes
# a table by term keeps a file open for each term, as sorting wide rows by term spills.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs assume."""
    for k, v in SQL_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


class MissingCheckpointDir(RuntimeError):
    """The session names no shared folder for checkpoints and written tables."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "checkpoints and warehouse tables are written there"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` has a folder, taking it from the settings."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return spark.sparkContext.getCheckpointDir()


def input_tag(path: str) -> str:
    """A short stable name for an input folder, used to keep each input's outputs apart."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def warehouse_for(spark: SparkSession, data_dir: str, name: str = "warehouse") -> str:
    """Default warehouse folder for the extract in ``data_dir``, under the shared root."""
    return f"{shared_root(spark)}/fletera/{name}-{input_tag(data_dir)}"


def new_run_id() -> str:
    """A sortable, unique id for one run of a job."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
