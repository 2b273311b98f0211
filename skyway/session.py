"""Where jobs keep their intermediate and output data.

Jobs write into the shared folder the cluster names in `spark.checkpoint.dir`,
so every executor can read what another wrote and lineage can be cut with
`DataFrame.checkpoint()`. Each run takes its own fresh sub-folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Folders made for local sessions without that setting, by application.
_local_dirs: dict[str, str] = {}


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A local-mode session without one gets a fresh folder on this machine
    (every task runs here); any other session must configure it.
    """
    sc = _context(spark)
    path = spark.conf.get(CHECKPOINT_CONF, None) or (_local_dirs.get(sc.applicationId) if sc is not None else None)
    if not path:
        master = sc.master if sc is not None else spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="skyway-")
        if sc is not None:  # the setting itself can't be changed in a running session
            _local_dirs[sc.applicationId] = path
    if sc is not None:
        sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run under the shared folder."""
    base = shared_dir(spark)
    path = os.path.join(base.rstrip("/"), "skyway", f"{label}-{uuid.uuid4().hex[:12]}")
    return path
