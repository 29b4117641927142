"""Session helpers shared by the iterative jobs."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN = uuid.uuid4().hex
_SERIAL = itertools.count()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from the session: ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. Iterative jobs refuse to run without one,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative jobs cut "
            "their lineage with checkpoint() there"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    The returned frame has a one-node plan and statistics taken from the
    written files. ``Dataset.checkpoint`` would keep the statistics of the
    original plan, and join size estimates multiply, so in an iterative job
    they grow round after round until planning itself stalls. Each call
    writes a new folder; folders are never reused within a run.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tripgraph-{_RUN}/{next(_SERIAL):06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_table_name() -> str:
    """A table name that nothing else in the session has."""
    return f"tripgraph_{_RUN}_{next(_SERIAL):06d}"


def create_bucketed(spark: SparkSession, name: str, columns: str, by: str, part: str | None = None) -> None:
    """Create an empty table in the checkpoint folder, bucketed ``by`` a column, with one folder per value of ``part``.

    It has as many buckets as shuffles have partitions, so joins and groupings by that column read it without a
    shuffle. Dropping the table leaves its files.
    """
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = f"{checkpoint_dir(spark).rstrip('/')}/tripgraph-{_RUN}/{name}".replace("\\", "\\\\").replace("'", "\\'")
    parts = f"PARTITIONED BY ({part}) " if part else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts}CLUSTERED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'")
