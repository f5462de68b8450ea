"""Session settings and the shared work folder.

Jobs that publish datasets (zones, checkpoints, exports) write below one work root.
On a cluster that root is the shared folder named by ``spark.checkpoint.dir``; a
local session without that setting gets a fresh folder of its own, which is also
registered as the checkpoint folder so that ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a lake session should carry; ``build_session`` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "shoplake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the lake's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Return the shared folder below which jobs write their datasets.

    The folder comes from the session (``spark.checkpoint.dir`` or an already set
    checkpoint folder). Only a local session may fall back to a folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="shoplake-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` below the work root."""
    return f"{work_root(spark)}/shoplake/{job}-{uuid.uuid4().hex[:12]}"
