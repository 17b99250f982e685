"""Session settings the library relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def require_ansi(spark: SparkSession) -> None:
    """Date parsing and number printing assume ANSI SQL mode (Spark's default)."""
    if str(spark.conf.get("spark.sql.ansi.enabled", "true")).lower() != "true":
        raise RuntimeError("omzet needs spark.sql.ansi.enabled=true")


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local-mode session without it
    (a laptop or a test) gets a fresh folder of its own, registered on the
    session so that later calls agree.
    """
    sc = spark.sparkContext
    folder = sc.getConf().get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="omzet-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job under the shared folder; a new run id when none is given."""
    return f"{shared_folder(spark)}/{job}/{run or uuid.uuid4().hex}"
