"""Incremental jobs over the source tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.functions.columns import age_band
from obligo.jobs.assemble import stored_inputs
from obligo.jobs.ingest import ingest_demographic_extract
from obligo.operators.history import latest_per_key
from obligo.operators.joins import lookup_join
from obligo.operators.model import load_model, save_model
from obligo.plans import assemble as A
from obligo.plans import modeling as M
from obligo.plans.prepare import LOAD_DATE, SNAPSHOT_COLUMNS
from obligo.session import output_root
from obligo.sources.tables import NIT, read_table
from obligo.streaming.keyed_table import KeyedTable
from obligo.streaming.snapshots import customer_table, merge_loads

FIXED_C = 1.0


def customer_snapshot_merge(spark: SparkSession, root: str, target_dir: str | None = None
                            ) -> DataFrame:
    """Merge every demographic load, oldest first, into a current-customer table.

    Without ``target_dir`` a new table folder is made for this call.
    """
    target = target_dir or f"{output_root(spark)}/tables/current_customers/{uuid.uuid4().hex}"
    return merge_loads(spark, read_table(spark, root, "customer_loads"), target)


def merge_extract(table: KeyedTable, extract: DataFrame) -> DataFrame:
    """Merge typed extract rows into the current-customer table; return the customers they changed.

    Extract rows come after all stored rows, in the order of their lines, so on
    equal load dates the stored row stays and a second merge changes nothing.
    """
    last = table.read().agg(F.coalesce(F.max("src_seq"), F.lit(0))).first()[0]
    first = extract.agg(F.coalesce(F.min("line_id"), F.lit(0))).first()[0]
    rows = extract.withColumn("src_seq", F.col("line_id") - first + last + 1).select(*SNAPSHOT_COLUMNS)
    table.upsert(latest_per_key(rows, [NIT], LOAD_DATE), table.next_version())
    return table.read().where(F.col("src_seq") > last)


def rescore_changed(scoring_list: DataFrame, cleaned: A.Cleaned, changed: DataFrame, model) -> DataFrame:
    """Obligations to score whose features differ once ``changed`` customers replace the old, scored both ways."""
    names = A.CUSTOMER_FEATURES
    touched = lookup_join(scoring_list, A.customer_features(changed), [NIT], "inner").checkpoint()
    new = touched.select("src_seq", F.struct(*names[:-1], age_band("edad_cli").alias(names[-1])).alias("new"))
    before = A.scoring_features(touched.select(*scoring_list.columns), cleaned)
    scored = model.predict(before, "probability_before").drop("prediction")
    differ = scored.join(new, "src_seq").where(~F.struct(*names).eqNullSafe(F.col("new")))
    after = model.predict(differ.withColumns({c: F.col(f"new.{c}") for c in names}), "probability_after")
    return after.select("src_seq", A.ID, *names, "probability_before", "probability_after")


def rescore_after_extract(spark: SparkSession, root: str, table_path: str | None = None,
                          model_path: str | None = None) -> DataFrame:
    """Load new demographic extracts and score again just the obligations whose features they change.

    ``table_path`` is the current-customer table and ``model_path`` a saved model
    of earlier runs.  What is missing is made first, from the stored loads.
    """
    cleaned = stored_inputs(spark, root)
    if model_path is None:
        model_path = f"{output_root(spark)}/models/{uuid.uuid4().hex}"
        weighted = M.materialize(M.collapsed_rows(A.training_features(cleaned)))
        save_model(M.fit(weighted, FIXED_C), spark, model_path)
        weighted.unpersist()
    table = customer_table(spark, table_path or f"{output_root(spark)}/tables/current_customers/{uuid.uuid4().hex}")
    if table.read() is None:
        table.upsert(cleaned.latest_snapshot, 0)
    cleaned.latest_snapshot = table.read()
    changed = merge_extract(table, ingest_demographic_extract(spark, root))
    return rescore_changed(read_table(spark, root, "scoring_list"), cleaned, changed, load_model(spark, model_path))
