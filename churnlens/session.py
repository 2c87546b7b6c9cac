"""Session settings and the shared working folder used to cut lineage.

Jobs that materialise intermediate tables write them under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage on a
cluster. Only a local session without that setting gets a private temporary
folder, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The shared working folder: the session's checkpoint folder.

    On a cluster the setting is required. In local mode, when it is unset, a
    fresh temporary folder is created and recorded on the session.
    """
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_CONF} to a shared folder; intermediate tables cannot live on one machine"
        )
    folder = tempfile.mkdtemp(prefix="churnlens-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_id() -> str:
    """A sortable, unique run id: UTC time then a random suffix."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"r{stamp}-{uuid.uuid4().hex[:8]}"


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/{purpose}/{new_run_id()}"
