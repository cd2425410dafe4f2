"""Fit weights for the rule-based risk score terms against observed churn."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keepline.functions.rules import RISK_TERMS
from keepline.functions.sql import exprs, literal
from keepline.learning import logistic
from keepline.learning.features import feature_array
from keepline.operators.keyed import empty
from keepline.sources.scratch import materialize

# L2 regularization strength: multiplies the sum of squared coefficients added to the mean log loss.
REG_PARAM = 0.0005


def fit_risk_terms(signals: DataFrame) -> DataFrame:
    """Fit a logistic regression of churn on the five risk terms and return each term's odds ratio per point.

    The terms have low cardinality, so the model is fit on distinct combinations weighted by customer count.
    """
    group_columns = exprs(
        f"{feature_array(RISK_TERMS.values())} AS features", "is_churned AS label"
    )
    combinations = materialize(
        signals.filter("is_churned IS NOT NULL").groupBy(*group_columns).count()
    )
    num_customers, num_churned = combinations.selectExpr(
        "sum(count)", "sum(IF(label, count, 0))"
    ).first()
    if not num_churned or num_churned == num_customers:
        return empty(
            signals.sparkSession, "term string, odds_ratio double, customers bigint"
        )

    weights = logistic.fit(
        combinations, len(RISK_TERMS), REG_PARAM, num_churned / num_customers
    )
    rows = (
        f"({literal(term)}, exp({literal(weight)}), {num_customers}L)"
        for term, weight in zip([*RISK_TERMS, "intercept"], weights)
    )
    return signals.sparkSession.sql(
        f"VALUES {', '.join(rows)} AS weights(term, odds_ratio, customers)"
    )
