"""Session settings and the shared working folder.

Jobs that write intermediate tables (to cut lineage and survive lost
executors) put them under the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs on a cluster")
    key = id(sc)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="cohortlens-")
        sc.setCheckpointDir(os.path.join(_LOCAL_DIRS[key], "rdd-checkpoints"))
    return _LOCAL_DIRS[key]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path no other run uses, under the shared working folder."""
    return f"{checkpoint_root(spark)}/cohortlens/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"
