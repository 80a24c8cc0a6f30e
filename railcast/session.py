"""Session construction and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every railcast job expects.  Times are computed in UTC by the
#: library itself, so the session time zone only affects how results print.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "railcast", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the railcast defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only a session with a
    local master and no such setting gets a scratch folder of its own, since
    there every task runs on this machine; a cluster session without the
    setting returns None and jobs that need shared storage refuse to run.
    """
    sc = spark.sparkContext
    sc_dir = sc.getCheckpointDir()
    if sc_dir:
        return sc_dir
    value = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if value:
        sc.setCheckpointDir(value)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="railcast-local-"))
        return sc.getCheckpointDir()
    return None


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's checkpoint folder for one run.

    Jobs that publish intermediate tables (stores, splits, models, trial logs)
    place them here when the caller gives no explicit path, so the files live
    on the storage the cluster shares rather than on one machine.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; pass an explicit output path or "
            "configure a shared checkpoint folder")
    return f"{base.rstrip('/')}/railcast/{purpose}/{uuid.uuid4().hex}"
