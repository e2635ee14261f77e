"""Spark session helpers.

`local_session` builds a session for local runs and tests.  On a cluster the
session comes from the launcher; the library then only reads settings from
it, in particular `spark.checkpoint.dir`, the shared folder where jobs cut
lineage and keep streaming checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FREEING = threading.Lock()


def local_session(
    cores: int | str = "*", app: str = "marketlens", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    When the setting is unset in a local run, a fresh folder is created and
    registered as the context's checkpoint folder so that later calls agree.
    On a cluster no machine's own folder would do, so an unset one is an error.
    """
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if folder:
        return folder
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not is_local(spark.sparkContext.master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-"))
    return spark.sparkContext.getCheckpointDir()


def is_local(master: str) -> bool:
    """Whether all of a session's tasks run in one process on this machine."""
    return master == "local" or master.startswith("local[")


def write_once(df: DataFrame) -> DataFrame:
    """`df` stored in the shared folder, for tables that several later steps read.

    Unlike a cached table it outlives lost executors and holds no executor storage.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_free(df: DataFrame) -> DataFrame:
    """`df` as a checkpoint, with the shuffle files behind it deleted as soon as it is written.

    By default Spark deletes them some time after the plans that made them are
    garbage; until then they fill the executors' disks.
    """
    conf = df.sparkSession.conf
    with _FREEING:
        before = conf.get(FREE_SHUFFLES, "false")
        conf.set(FREE_SHUFFLES, "true")
        try:
            # Spark reads the setting when a DataFrame is made, so other queries keep theirs.
            df = df.select("*")
        finally:
            conf.set(FREE_SHUFFLES, before)
    return df.checkpoint()


def work_folder(spark: SparkSession, name: str) -> str:
    """A named sub-folder of the shared folder for one job's outputs."""
    return os.path.join(shared_folder(spark), name)
