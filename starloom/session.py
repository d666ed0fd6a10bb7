"""Session settings and the shared folder that jobs write durable intermediate data to."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from runtime sizes,
# splits skewed join partitions (one customer places a tenth of all sales) and coalesces small
# shuffle partitions; ANSI mode makes integer overflow an error instead of a silent wrap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "starloom", **conf: str) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only a local-mode
    session without either gets a fresh temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")



def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job's durable output."""
    return "/".join([shared_dir(spark), "starloom", *parts])


def new_run_id() -> str:
    """A sortable id for one run of a job."""
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + f"-{os.getpid()}"


_default_as_of: list[str | dt.datetime] = []


def set_default_as_of(as_of: str | dt.datetime) -> None:
    """Choose the load time of all jobs of this process that are given none."""
    _default_as_of[:] = [parse_as_of(as_of)]


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    """The run's 'now': the given time, or else the process's (see :func:`set_default_as_of`), or else
    the warehouse default."""
    if as_of is None:
        from . import AS_OF_DEFAULT

        as_of = _default_as_of[0] if _default_as_of else AS_OF_DEFAULT
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(as_of)
