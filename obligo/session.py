"""Session helpers: recommended settings and the shared output folder."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  AQE re-plans joins from runtime sizes
# (a small side is broadcast only when its measured size is under the
# threshold), coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "obligo",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def send_package(spark: SparkSession) -> None:
    """Make this package importable for Python code on the executors, once per application."""
    archive_for(spark.sparkContext.applicationId, spark)


@cache
def archive_for(application: str, spark: SparkSession) -> str:
    package = Path(__file__).parent
    target = Path(tempfile.mkdtemp(prefix="obligo-package-")) / "obligo"
    archive = shutil.make_archive(str(target), "zip", package.parent, package.name)
    # Spark copies the file to every executor; only the driver reads the local folder.
    spark.sparkContext.addPyFile(archive)
    return archive


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...) so that
    checkpoints and intermediate tables survive the loss of an executor.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example with SparkContext.setCheckpointDir)")
        # A single-machine session has no shared file system to name, so a
        # fresh local folder serves; clusters must configure their own.
        found = tempfile.mkdtemp(prefix="obligo-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir() or found
    return found.rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder.

    The copy is Parquet, so rows that are read several times, a few columns at a
    time, are computed once and take little space.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/rows/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Default folder for written tables, reports, prediction files and streams.

    ``obligo.output.dir`` if set, otherwise ``obligo-output`` in the folder that
    ``spark.checkpoint.dir`` names.  Spark keeps each session's checkpoints in a
    folder of its own below that, so outputs go beside it: sessions with equal
    settings share them.
    """
    found = spark.conf.get("obligo.output.dir", None)
    if found:
        return found.rstrip("/")
    return checkpoint_dir(spark).rpartition("/")[0] + "/obligo-output"
