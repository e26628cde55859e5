"""Session settings and the shared output location of jobs."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution re-plans joins at runtime (broadcasting
#: only sides whose measured size is under the threshold) and splits skewed partitions, which
#: matters because one business can hold a tenth of all reviews.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

OUTPUT_CONF = "spark.grumble.output.dir"


def build_session(master: str | None = None, app: str = "grumble", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings win over the defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        return named.rstrip("/")
    current = sc.getCheckpointDir()
    return current.rstrip("/") if current else None


@functools.cache
def _scratch_of(application: str) -> str:
    return tempfile.mkdtemp(prefix="grumble-")


def output_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables and models.

    ``spark.grumble.output.dir`` wins; otherwise it is a ``grumble`` folder inside the checkpoint
    folder the cluster names. Without either, only a session that runs in one process may go on:
    it gets a temporary folder of its own. On a cluster executors would not see each other's
    files there, so the job stops with an error instead.
    """
    explicit = spark.conf.get(OUTPUT_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_root(spark)
    if root:
        return f"{root}/grumble"
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return _scratch_of(spark.sparkContext.applicationId)
    raise ValueError(
        f"name a folder that all executors share in {OUTPUT_CONF} or spark.checkpoint.dir")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output under the output root."""
    return "/".join([output_root(spark), *parts])


def run_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path for one run's snapshot, so a job never overwrites what it reads."""
    return "/".join([output_root(spark), *parts, f"run-{uuid.uuid4().hex[:12]}"])


def dataset_key(data_dir: str) -> str:
    """A folder name that tells outputs of different input folders apart."""
    import hashlib

    clean = data_dir.rstrip("/")
    name = clean.rsplit("/", 1)[-1] or "data"
    return f"{name}-{hashlib.md5(clean.encode()).hexdigest()[:8]}"


def data_output_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a named output derived from the tables in ``data_dir``."""
    return output_path(spark, dataset_key(data_dir), *parts)
