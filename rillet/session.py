"""Session helpers shared by every job: table loading, UTC, shared work folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def use_utc(spark: SparkSession) -> None:
    """All jobs render and bucket civil time in UTC unless a zone is passed."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is made and registered so that
    tests and single-machine runs work; on a cluster the setting is required, because
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="rillet-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/rillet/{name}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the checkpoint folder (reliable, so a lost
    executor does not lose it)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<base>/<name>.parquet`` as a stream of its files. A table stored as one file is
    read through a glob that matches just that file (the file source wants a folder or a
    pattern)."""
    path = os.path.join(base, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    pattern = path if os.path.isdir(path) else f"{path[:-1]}[{path[-1]}]"
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(pattern)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files of a known schema as a stream of its files."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions than cores,
    before CPU-heavy per-row work. Inputs already split at least that finely pass unchanged,
    so large tables pay no extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def ship_package(spark: SparkSession) -> None:
    """Make ``rillet`` importable in the Python workers of a local session, once: jobs that
    run pandas functions on executors refer to them by module. The package is zipped and
    handed to Spark, which puts it on the workers' path. On a cluster, submit with
    ``--py-files`` instead; nothing is staged on the driver's disk there."""
    sc = spark.sparkContext
    if getattr(sc, "_rillet_shipped", False) or not sc.master.startswith("local"):
        return
    import shutil

    import rillet

    pkg_dir = os.path.dirname(os.path.abspath(rillet.__file__))
    staging = tempfile.mkdtemp(prefix="rillet-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "rillet"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="rillet")
    sc.addPyFile(archive)
    sc._rillet_shipped = True
