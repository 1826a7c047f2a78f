"""Cleaning, cadence, latest-row and assembly jobs against the expected-result SQL."""

import pytest

from obligo.jobs import assemble, prepare
from obligo.jobs import expected_sql as R
from tests.compare import assert_same, duck

CASES = [
    (prepare.required_values, R.REQUIRED_VALUES),
    (prepare.clean_labelled, R.CLEAN_LABELLED),
    (prepare.canonical_products, R.CANONICAL_PRODUCTS),
    (prepare.active_payments, R.ACTIVE_PAYMENTS),
    (prepare.dates_per_obligation, R.DATES_PER_OBLIGATION),
    (prepare.month_gaps, R.MONTH_GAPS),
    (prepare.cadence_counts, R.CADENCE_COUNTS),
    (prepare.monthly_obligations, R.MONTHLY_OBLIGATIONS),
    (prepare.monthly_payments, R.MONTHLY_PAYMENTS),
    (prepare.latest_label_per_obligation, R.LATEST_LABEL_PER_OBLIGATION),
    (prepare.latest_payment_per_obligation, R.LATEST_PAYMENT_PER_OBLIGATION),
    (prepare.latest_customer_snapshot, R.LATEST_CUSTOMER_SNAPSHOT),
    (prepare.latest_score_per_obligation, R.LATEST_SCORE_PER_OBLIGATION),
    (prepare.first_score_per_obligation, R.FIRST_SCORE_PER_OBLIGATION),
    (prepare.composite_ids, R.COMPOSITE_ID),
    (prepare.probability_bands, R.PROBABILITY_BANDS),
    (prepare.payment_classes, R.PAYMENT_CLASS),
    (prepare.age_bands, R.AGE_BAND),
    (assemble.training_features, R.TRAINING_FEATURES),
    (assemble.scoring_features, R.SCORING_FEATURES),
    (assemble.training_rows_per_id, R.TRAINING_ROWS_PER_ID),
    (assemble.training_rows_by_label_month, R.TRAINING_ROWS_BY_LABEL_MONTH),
    (assemble.payment_behaviour_by_month, R.PAYMENT_BEHAVIOUR_BY_MONTH),
    (assemble.scoring_coverage, R.SCORING_COVERAGE),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_expected_sql(spark, scale, job, sql):
    from tests.conftest import data_root
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
