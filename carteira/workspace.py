"""Where jobs keep the tables, checkpoints and exports they write.

Everything goes below the shared folder the session names in
``spark.checkpoint.dir``, so that executors on any machine see the same
files and a lost executor never takes written state with it.
"""

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; it must be configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job run below the shared root."""
    return f"{shared_root(spark)}/carteira/{purpose}-{uuid.uuid4().hex}"
