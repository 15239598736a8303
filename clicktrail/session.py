"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "clicktrail", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session configured for event analytics.

    Adaptive execution stays on (runtime coalescing and skew-join splitting);
    the session time zone is UTC so that any timestamp rendering matches the
    UTC conventions of the event record.  JSON objects may repeat a key, whose last
    value counts.  The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def hand_over_small_batches(spark: SparkSession, most: str = "4m") -> None:
    """Let Spark hand rows to Python in batches of about ``most`` bytes.

    By default a batch holds up to 10,000 rows or 64 MB, and with long texts every
    running task needs that several times over, in the JVM and in Python.  The setting
    holds for the whole session; one that it already has stays.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, most)


def shared_work_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Jobs that must cut lineage or keep
    stream state write below it, never to a machine-local folder; only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example with SparkContext.setCheckpointDir)"
            )
        # A single-machine session: every task sees the local disk.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="clicktrail-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared work root, unique to this run."""
    return f"{shared_work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
