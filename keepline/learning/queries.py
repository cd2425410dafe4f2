"""Predefined queries that fit a model and return its results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from keepline.defaults import FORECAST_MONTH, PREDICTION_CUTOFF, REPORT_DATE
from keepline.learning import churn, usage, weights
from keepline.plans.customers import with_latest_plan_type
from keepline.plans.models import Models
from keepline.schemas import CUSTOMERS, SUBSCRIPTIONS, USAGE


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = PREDICTION_CUTOFF
) -> DataFrame:
    """Return each customer's churn probability for the two months after the cutoff, with the actual outcome."""
    return churn.predict_churn(Models.at(spark, data_dir), cutoff)


def risk_signal_weights(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the odds ratio of actual churn per point for each of the five risk signals."""
    models = Models.at(spark, data_dir, as_of)
    # Churn ends subscriptions, so using the active plan would leak the label.
    signals = models.signals.drop("plan_type")
    return weights.fit_risk_terms(
        with_latest_plan_type(signals, models.staged(SUBSCRIPTIONS), models.plans)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four usage segments, so that churn can be compared across segments."""
    models = Models.at(spark, data_dir)
    return usage.segment_customers(models.staged(CUSTOMERS), models.staged(USAGE))


def usage_forecast(
    spark: SparkSession, data_dir: str, month: date = FORECAST_MONTH
) -> DataFrame:
    """Return each customer's forecast data usage for a month, with the previous and actual values."""
    models = Models.at(spark, data_dir)
    return usage.forecast_data_use(
        models.staged(CUSTOMERS), models.staged(USAGE), month
    )
