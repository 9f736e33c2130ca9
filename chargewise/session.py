"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: strict ANSI casts (malformed numbers fail the
# job), UTC clocks, and adaptive execution so joins against small dimensions
# become broadcasts only after their measured size is known, skewed join
# partitions are split and small shuffle partitions are coalesced.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keys that differ only in case become one; the later value counts.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    # Run dates are text keys; partition folders must not turn them into dates.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
}


# Starting points for a large cluster reading tens of terabytes: many initial
# shuffle partitions that adaptive execution coalesces to about 256 MB each,
# input splits of 256 MB, skew splitting from 1 GB partitions on, and
# broadcasts only below 64 MB of measured size.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(master: str | None = None, app_name: str = "chargewise", large_cluster: bool = False,
                  **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the warehouse needs.

    ``large_cluster`` adds :data:`LARGE_CLUSTER_CONF`; explicit ``conf``
    entries win over both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    sizing = LARGE_CLUSTER_CONF if large_cluster else {}
    for key, value in {**REQUIRED_CONF, **sizing, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Apply the runtime settings above to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


# A page body is megabytes of text. By default 4096 of them would be held at once.
PAGE_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "16",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


@contextmanager
def page_batches(spark: SparkSession) -> Iterator[None]:
    """Read and hand on few rows at a time in the jobs run inside, for tables of page bodies."""
    before = {key: spark.conf.get(key) for key in PAGE_CONF}
    try:
        for key, value in PAGE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session with no
    setting gets a fresh folder of its own, so tests and laptops work; a cluster
    without the setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="chargewise-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared root for one job's outputs."""
    return f"{shared_root(spark)}/chargewise/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor Python workers.

    Jobs that run Python on executors (the paged fetch, object backups) call
    this first. The package is zipped once per driver process and added with
    ``addPyFile``, which Spark distributes to every executor; an installed
    package makes it unnecessary, and it is then harmless.
    """
    package_dir = os.path.dirname(os.path.abspath(__file__))
    key = f"{id(spark.sparkContext)}:{package_dir}"
    if key in _SHIPPED:
        return
    digest = hashlib.sha1()
    files = []
    for folder, _dirs, names in os.walk(package_dir):
        for name in sorted(names):
            if name.endswith(".py") or name.endswith(".sql"):
                path = os.path.join(folder, name)
                files.append(path)
                with open(path, "rb") as fh:
                    digest.update(fh.read())
    target = os.path.join(tempfile.gettempdir(), f"chargewise-{digest.hexdigest()[:16]}.zip")
    if not os.path.exists(target):
        parent = os.path.dirname(package_dir)
        partial = f"{target}.{uuid.uuid4().hex}"
        with zipfile.ZipFile(partial, "w") as zf:
            for path in files:
                zf.write(path, os.path.relpath(path, parent))
        os.replace(partial, target)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
