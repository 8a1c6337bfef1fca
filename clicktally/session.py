"""Session settings and shared working folders.

Jobs that keep durable state (stream checkpoints, counter tables, quarantines)
put it below the folder the cluster names in ``spark.checkpoint.dir``, which
must be on storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every clicktally job relies on: times in the logs carry no zone and
# are read as UTC, and AQE picks join strategies and partition counts from the
# sizes it observes at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stopGracefullyOnShutdown": "true",
}


def build_session(app_name: str = "clicktally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """Session settings for what is started inside; afterwards they are as before."""
    before = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job state.

    Reads ``spark.checkpoint.dir`` from the session.  Only when the session
    names none (a local test session) is a fresh local folder made and kept for it.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="clicktally-"))
    return spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder below the checkpoint root that no earlier run has used."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clicktally/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote storage."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
