"""Where jobs keep tables and progress they write for themselves.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``. A
local session without that setting gets a fresh temporary folder, set as its
checkpoint directory; a cluster session without it is refused, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="tripmart-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the work root."""
    return f"{work_root(spark)}/tripmart/{label}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database whose tables live under the work root."""
    name = re.sub(r"\W", "_", f"tm_{label}_{uuid.uuid4().hex[:10]}").lower()
    location = new_work_dir(spark, f"db-{label}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
