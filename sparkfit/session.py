"""Session helpers: a local session for tests and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings this library expects (UTC, AQE, no UI)."""
    session = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("sparkfit")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    shared_dir(session)
    return session


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Tables this library writes (clean tables, model tables, stream results)
    live below it, so every executor can reach them.  On a local master with
    no folder set, a fresh temporary folder is used and registered; on a
    cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="sparkfit-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir().rstrip("/")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder, without leaving the shuffle files of that step on disk."""
    spark = df.sparkSession
    shared_dir(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # The new DataFrame plans shuffles of its own, so nothing else reads the deleted files.
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def table_root(spark: SparkSession) -> str:
    """The folder of tables that outlive an application.

    ``spark.sparkfit.tables.dir`` names it; without that setting it is the
    configured checkpoint folder itself, not the sub-folder that Spark makes
    there anew for every application.
    """
    named = spark.conf.get("spark.sparkfit.tables.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return named.rstrip("/") if named else shared_dir(spark).rpartition("/")[0]


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """A stable folder for table ``name`` derived from input folder ``data_dir``.

    Every application that runs a job over the same input reaches the same
    folder, so merges and streams continue where the last run ended.
    """
    shared_dir(spark)
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{table_root(spark)}/sparkfit-tables/{tag}/{name}"


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, once per Spark context.

    Operators that run NumPy code inside tasks (grouped and mapped pandas
    functions) need the package on every executor.  When it is not installed
    there, it is zipped on the driver and added with ``addPyFile``, the same
    mechanism as ``--py-files``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="sparkfit-py-")
    path = os.path.join(target, "sparkfit.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(id(sc))
