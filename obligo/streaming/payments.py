"""Streaming payment jobs: cadence per obligation and latest active payment.

Payment rows arrive as files in a folder (any number per micro-batch, late
and restated rows included).  A streaming aggregation keeps per-obligation
state in Spark's fault-tolerant state store: the set of distinct active
cut-off dates for the cadence, and the best row so far for the latest
payment.  Each micro-batch emits only the obligations it changed, which are
upserted into a keyed table.  The stream's checkpoint records which files
were consumed and the state after each batch, so a stopped run resumes
without losing or repeating rows; a replayed batch rewrites its own piece of
the table and is therefore applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.operators.clean import drop_all_zero
from obligo.operators.history import cadence
from obligo.plans.prepare import INACTIVE_WHEN_ZERO, LATEST_PAYMENT_COLUMNS
from obligo.functions.columns import nan_to_null
from obligo.session import output_root
from obligo.sources.tables import KEY, SCHEMAS
from obligo.streaming.keyed_table import KeyedTable


def payment_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None
                   ) -> DataFrame:
    """Payment rows of the Parquet files landing in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(SCHEMAS["payment_months"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def cadence_updates(payments: DataFrame) -> DataFrame:
    """Per obligation: sorted distinct active dates, their number and the cadence."""
    active = drop_all_zero(payments, INACTIVE_WHEN_ZERO)
    dates = active.groupBy(*KEY).agg(F.collect_set("fecha_corte").alias("_dates"))
    fechas = F.array_sort("_dates")
    return dates.select(*KEY, fechas.alias("fechas"), F.size(fechas).alias("n_fechas"),
                        cadence(fechas).alias("frecuencia_meses"))


def latest_payment_updates(payments: DataFrame) -> DataFrame:
    """Per obligation: the active row with the greatest cut-off, ties to the lowest src_seq."""
    active = drop_all_zero(payments, INACTIVE_WHEN_ZERO)
    values = [c for c in LATEST_PAYMENT_COLUMNS if c not in KEY]
    best = active.groupBy(*KEY).agg(F.max_by(
        F.struct(*values), F.struct("fecha_corte", (-F.col("src_seq")).alias("_t"))).alias("_row"))
    return best.select(*KEY, "_row.src_seq", "_row.fecha_corte",
                       *[nan_to_null(f"_row.{c}").alias(c) for c in
                         ("valor_cuota_mes", "pago_total", "porc_pago")],
                       "_row.ajustes_banco")


def run_into_table(updates: DataFrame, table: KeyedTable, checkpoint: str,
                   available_now: bool = True) -> None:
    """Run a streaming aggregation in update mode, upserting each batch's
    changed keys into ``table`` as version ``batch_id``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)
    writer = (updates.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()


def _paths(spark: SparkSession, name: str, target_dir: str | None, checkpoint: str | None):
    """Table and checkpoint of a stream, side by side in the output folder by
    default: a later session must find both or neither."""
    base = f"{output_root(spark)}/streams/{name}"
    return target_dir or f"{base}/table", checkpoint or f"{base}/checkpoint"


def cadence_stream(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                   checkpoint: str | None = None, files_per_batch: int | None = 1) -> DataFrame:
    """Keep each obligation's cadence current from streamed payment files;
    returns the keyed result table after all available files."""
    target, ck = _paths(spark, "cadence", target_dir, checkpoint)
    table = KeyedTable(spark, target, KEY)
    run_into_table(cadence_updates(payment_stream(spark, source_dir, files_per_batch)), table, ck)
    return table.read()


def latest_payment_stream(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int | None = 1
                          ) -> DataFrame:
    """Keep the latest active payment row of each obligation from streamed
    payment files; returns the keyed result table after all available files."""
    target, ck = _paths(spark, "latest_payment", target_dir, checkpoint)
    table = KeyedTable(spark, target, KEY)
    run_into_table(latest_payment_updates(payment_stream(spark, source_dir, files_per_batch)),
                   table, ck)
    return table.read()
