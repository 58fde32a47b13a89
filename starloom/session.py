"""Session settings the library relies on.

All calendar attributes are defined in UTC, so every entry point calls
:func:`use_utc` before deriving dates. Lineage is cut with reliable
checkpoints in the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Make date and hour extraction use UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder.

    That is the folder named by ``spark.checkpoint.dir``, or, where that is unset,
    one inside the warehouse, which all executors share too.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        configured = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage: later stages read fixed values (for example
    row ids drawn once for gap-free keys) and a lost executor costs a re-read,
    not a recomputation of the whole plan. The plan runs exactly once.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def written_once(rows: DataFrame | Iterable[DataFrame]) -> Iterator[DataFrame]:
    """Write ``rows`` as :func:`materialize` does, for use inside a ``with`` block, which removes the table at its end.

    Rows that come in several parts are written one part after another.
    """
    path = None
    for part in [rows] if isinstance(rows, DataFrame) else rows:
        spark = part.sparkSession
        path = path or scratch_path(spark, "shared")
        part.write.mode("append").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name inside the shared checkpoint folder, for outputs of one run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starloom-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
