"""Portfolio reports against their expected-result SQL."""

import pytest

from obligo.jobs import assemble, backtest, portfolio
from obligo.jobs import portfolio_sql as R
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (portfolio.payments_with_cadence, R.PAYMENTS_WITH_CADENCE),
    (portfolio.missing_value_ranking, R.MISSING_VALUE_RANKING),
    (portfolio.payment_roll_rates, R.PAYMENT_ROLL_RATES),
    (portfolio.payment_restatements, R.PAYMENT_RESTATEMENTS),
    (portfolio.upstream_score_reliability, R.UPSTREAM_SCORE_RELIABILITY),
    (portfolio.customer_attribute_history, R.CUSTOMER_ATTRIBUTE_HISTORY),
    (portfolio.feature_drift_report, R.FEATURE_DRIFT_REPORT),
    (backtest.features_as_of_month, R.FEATURES_AS_OF_MONTH),
    (assemble.training_exclusions, R.TRAINING_EXCLUSIONS),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_expected_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root), sql)
