"""Session helpers: a sensible local session and per-run working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "casewise", shuffle_partitions: int | None = None,
                  initial_partitions: int | None = None, advisory_partition_bytes: str | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the UI off.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide. For large
    inputs give ``initial_partitions`` generously (for example a few times the
    cluster's cores): adaptive execution starts every shuffle with that many
    partitions and merges them down to ``advisory_partition_bytes`` each, so
    partitions fit in executor memory without tuning per job.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if initial_partitions:
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
    if advisory_partition_bytes:
        builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, snapshots and stream checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. Only a local session without one gets a
    fresh temporary folder; a cluster session without one is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            spark.sparkContext.setCheckpointDir(folder)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running casewise jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="casewise-"))
        folder = spark.sparkContext.getCheckpointDir()
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/casewise/{label}-{uuid.uuid4().hex[:12]}"


def unique_name(label: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | None) -> Iterator[None]:
    """Change a session setting for the duration of a block; ``None`` leaves it as it is."""
    before = spark.conf.get(name, None)
    if value is not None:
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if value is not None:
            spark.conf.unset(name) if before is None else spark.conf.set(name, before)
