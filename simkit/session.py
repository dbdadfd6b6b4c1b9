"""Session construction and the shared scratch folder.

Jobs that write intermediate tables or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``; that folder is shared by every executor,
so written tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "simkit", partitions: int = 200, master: str | None = None) -> SparkSession:
    """A session with adaptive execution on and a fixed shuffle width.

    ``partitions`` sets ``spark.sql.shuffle.partitions``. The pairing step
    multiplies rows, so AQE cannot size it from its input: the width must be
    chosen for the co-rating volume, and AQE only coalesces small outputs.
    """
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    When neither is set, a ``local`` master (one machine, so any folder is
    shared by all its executor threads) gets a fresh temporary folder; on a
    cluster this raises, because a machine-local folder is not safe there.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_KEY)
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="simkit-checkpoint-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared scratch folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-existing path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/simkit-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpointing at the shared folder if it is unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
