"""Session-level helpers: the shared work folder and output locations.

The library never changes session configuration.  Tables that a job writes and
the checkpoints it uses to cut lineage live under the folder the session names
in ``spark.checkpoint.dir`` (a shared file system on a cluster).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required: checkpoints and result tables in a
    machine-local folder would be lost with the executor.  Only a local-mode
    session without the setting gets a scratch folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        sc = spark.sparkContext
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example an HDFS or object-store path) before running jobs"
            )
        path = _LOCAL_FALLBACK.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="flipwise-"))
        sc.setCheckpointDir(path + "/checkpoints")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes into the shared work folder."""
    base = work_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base + "/checkpoints")
    return base


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written result table, unique per call."""
    return f"{work_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint in the shared folder.

    Used where a plan is read twice and must not be recomputed differently
    (range-partition boundaries, generated row ids), and to bound lineage in
    long iterative jobs.  Survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
