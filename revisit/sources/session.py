"""Session-level helpers: reliable checkpoints and shared scratch locations.

Lineage is cut with ``DataFrame.checkpoint`` into the cluster's shared checkpoint
folder, named by ``spark.checkpoint.dir``.  That setting is read from the session;
it is never invented here, except on a ``local`` master, where the machine's temp
folder is the only storage there is.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for job outputs under the shared checkpoint folder.

    On a ``local`` master without a checkpoint folder, a new temp folder is used.
    Elsewhere a missing setting is an error: a machine-local folder would not be
    visible to the executors.
    """
    base = checkpoint_dir(spark)
    if base is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="revisit-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` and cut its lineage.

    With a checkpoint folder, the data is written there, so a lost executor costs a
    re-read rather than a recomputation from the source.  Without one it is persisted
    in memory and on disk, and recomputed from lineage if lost.
    """
    if checkpoint_dir(df.sparkSession):
        # Persist first: writing a checkpoint reruns the plan unless its blocks are cached.
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


@contextmanager
def shuffle_partition_size(spark: SparkSession, size: str) -> Iterator[None]:
    """Let adaptive execution aim at shuffle partitions of ``size`` while the block runs, then restore the setting.

    The setting is the session's, so other jobs that it starts meanwhile follow it too.
    """
    before = spark.conf.get(PARTITION_SIZE, None)
    spark.conf.set(PARTITION_SIZE, size)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PARTITION_SIZE)
        else:
            spark.conf.set(PARTITION_SIZE, before)
