"""Exploration reports and audits against the expected-result SQL."""

import pytest

from obligo.jobs import explore as E
from obligo.jobs import expected_sql as R
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (E.table_overview, R.TABLE_OVERVIEW),
    (E.payment_preview, R.PAYMENT_PREVIEW),
    (E.column_profile, R.COLUMN_PROFILE),
    (E.numeric_summary, R.NUMERIC_SUMMARY),
    (E.distinct_customers, R.DISTINCT_CUSTOMERS),
    (E.duplicate_rows, R.DUPLICATE_ROWS),
    (E.repeated_keys, R.REPEATED_KEYS),
    (E.distinct_dates, R.DISTINCT_DATES),
    (E.key_coverage, R.KEY_COVERAGE),
    (E.null_date_audit, R.NULL_DATE_AUDIT),
    (E.payment_flag_audit, R.PAYMENT_FLAG_AUDIT),
    (E.snapshot_audit, R.SNAPSHOT_AUDIT),
    (E.label_balance, R.LABEL_BALANCE),
    (E.product_counts, R.PRODUCT_COUNTS),
    (E.customers_per_group, R.CUSTOMERS_PER_GROUP),
    (E.payment_value_counts, R.PAYMENT_VALUE_COUNTS),
    (E.products_per_segment, R.PRODUCTS_PER_SEGMENT),
    (E.region_counts_latest, R.REGION_COUNTS_LATEST),
    (E.load_date_counts, R.LOAD_DATE_COUNTS),
    (E.review_extract, R.REVIEW_EXTRACT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_expected_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_stage_counts_match_expected_sql(spark, sf001):
    from obligo.jobs.load import stage_row_counts
    assert_same(stage_row_counts(spark, sf001), duck(sf001), R.STAGE_ROW_COUNTS)


def test_load_and_clean_writes_and_replaces(spark, sf001, tmp_path):
    from obligo.jobs.load import load_and_clean_sources
    out = str(tmp_path / "cleaned")
    first = load_and_clean_sources(spark, sf001, out)
    assert_same(first, duck(sf001), R.LOAD_AND_CLEAN_SOURCES)
    again = load_and_clean_sources(spark, sf001, out)
    assert sorted(again.collect()) == sorted(first.collect())
    kept = spark.read.parquet(out + "/labelled_months")
    assert kept.count() == dict((r.table_name, r.rows_kept) for r in first.collect())["labelled_months"]


def test_csv_roundtrip_is_exact(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from obligo.jobs.load import csv_roundtrip
    from obligo.sources.tables import read_table
    back = csv_roundtrip(spark, odd, str(tmp_path / "csv"))
    src = read_table(spark, odd, "labelled_months")
    src = src.select(*[F.when(~F.isnan(f.name), F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
                       for f in src.schema.fields])
    assert back.schema == src.schema
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
