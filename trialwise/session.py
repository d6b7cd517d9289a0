"""Session settings and the shared folders jobs write to.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only a local-mode session without that
setting (a developer machine or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "trialwise", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def cluster_settings(input_bytes: int, executor_cores: int = 1000 * 4) -> dict[str, str]:
    """Shuffle and scan settings for a cluster reading ``input_bytes``.

    Scan splits of 512 MB keep a task's input inside executor memory while
    keeping the number of map tasks (and shuffle blocks) moderate.  The
    initial shuffle width is one partition per 4 GB of input, at least two
    waves of tasks and at most 50,000: the analyses aggregate map-side, so
    shuffles carry far less than their input, and adaptive execution
    coalesces partitions to the 256 MB advisory size and splits skewed ones.
    """
    mb = 1 << 20
    width = min(50_000, max(2 * executor_cores, input_bytes // (4096 * mb)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(width),
        "spark.sql.shuffle.partitions": str(width),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * mb),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(512 * mb),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * mb),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set SQL options on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, only a local-mode session gets its own folder;
    a cluster session must name one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="trialwise-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_dir(spark)}/trialwise/{name}-{uuid.uuid4().hex[:12]}"
