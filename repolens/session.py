"""Session construction and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "repolens",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Timestamps are handled in UTC; adaptive execution re-plans joins and
    coalesces partitions at run time. On a cluster leave ``master`` unset and
    size ``shuffle_partitions`` for the data (about 128 MiB of shuffle per task).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir``). Only a local-mode
    session without one gets a fresh folder of its own, since there every task
    runs on the same machine; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
            root = tempfile.mkdtemp(prefix="repolens-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Like ``checkpoint()`` this cuts the lineage, so a lost executor never
    recomputes earlier work. Unlike it, the table read back carries no size
    estimate inherited from the plan that produced it: without column
    statistics Spark estimates a join as the product of its inputs, and an
    iteration that joins its own checkpointed results round after round would
    carry those products forward until planning itself stalls.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchTables:
    """Intermediate tables of one job, each deleted as soon as the job no longer reads it."""

    def __init__(self) -> None:
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like :func:`materialize`, remembering where the table went."""
        path = scratch_path(df.sparkSession, purpose)
        df.write.mode("errorifexists").parquet(path)
        saved = df.sparkSession.read.schema(df.schema).parquet(path)
        self._paths[id(saved)] = (saved, path)
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that :meth:`save` returned; anything else is left alone."""
        for table in tables:
            _, path = self._paths.pop(id(table), (None, None))
            if path:
                target = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
                conf = table.sparkSession.sparkContext._jsc.hadoopConfiguration()
                target.getFileSystem(conf).delete(target, True)
