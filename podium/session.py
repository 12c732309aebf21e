"""Session settings and the shared working folder.

Jobs that materialise intermediate tables (``DataFrame.checkpoint``) or write outputs need a
folder every executor can reach. On a cluster that folder is ``spark.checkpoint.dir``; it is
read from the running session and never invented. Only a local-mode session without one gets
a private folder under the system temp directory, which is what tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

#: Settings every podium session should run with: ANSI SQL, UTC, adaptive execution with
#: skew-join splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    master: str | None = None, app_name: str = "podium", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up on first use.

    Uses ``spark.checkpoint.dir`` (or a folder already set on the context). A local-mode
    session with neither gets a fresh private temp folder; a cluster session without one is
    an error, because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="podium-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared working folder for one job's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "podium-out", f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range slices."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
