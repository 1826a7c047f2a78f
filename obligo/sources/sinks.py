"""Writers for reports, cleaned tables and prediction files.

Writes are distributed (one file per partition) and replace earlier output
at the same path.  Each writer returns the written data read back, so a
caller continues from stored data rather than recomputing the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.functions.columns import run_date_stamp
from obligo.session import output_root


def _target(df: DataFrame, sub: str, name: str, folder: str | None) -> str:
    base = folder.rstrip("/") if folder else output_root(df.sparkSession) + "/" + sub
    return f"{base}/{name}"


def write_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a table as Parquet (replacing it) and read it back."""
    path = _target(df, "tables", name, folder)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write a report as Parquet (replacing it) and read it back.

    Parquet keeps arrays and long text whole.
    """
    path = _target(df, "reports", name, folder)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_predictions(df: DataFrame, run_date, folder: str | None = None,
                      id_col: str = "ID", label_col: str = "var_rpta_alt") -> DataFrame:
    """Write predictions as the dated, space-separated text file with a header.

    The file ``respuesta_corrida_<y>_<m>_<d>.txt`` is written by all tasks in
    parallel as parts.  The header is the first part, so concatenating the
    parts in name order gives the file; no row is moved or sorted for it.  A
    rerun on the same date replaces it.  Returns the rows read back.
    """
    spark = df.sparkSession
    base = folder.rstrip("/") if folder else output_root(spark) + "/runs"
    path = f"{base}/{run_date_stamp(run_date.year, run_date.month, run_date.day)}.txt"
    header = spark.range(1, numPartitions=1).select(F.lit(f"{id_col} {label_col}").alias("value"))
    lines = df.select(F.concat_ws(" ", F.col(id_col), F.col(label_col).cast("string")).alias("value"))
    header.union(lines).write.mode("overwrite").option("encoding", "UTF-8").text(path)
    return read_predictions(spark, path, id_col, label_col)


def read_predictions(spark, path: str, id_col: str = "ID", label_col: str = "var_rpta_alt"
                     ) -> DataFrame:
    """Rows of a prediction file written by ``write_predictions``."""
    lines = spark.read.text(path).filter(F.col("value") != f"{id_col} {label_col}")
    parts = F.split(F.col("value"), " ")
    return lines.select(parts[0].alias(id_col), parts[1].cast("int").alias(label_col))
