"""Usage-based customer segmentation and next-month data usage forecasting. All inputs are staged tables."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from keepline.functions.dates import month_number
from keepline.functions.numbers import mean
from keepline.functions.sql import exprs, literal
from keepline.learning.features import feature_array, with_feature_vector
from keepline.plans.revenue import monthly_usage
from keepline.sources.scratch import materialize

_PROFILE_FEATURES = {
    "avg_data_gb": "data_used_gb",
    "avg_call_minutes": "call_minutes_used",
    "avg_sms": "sms_sent",
}

# Forecast lookback window, in months.
LAGS = 6

# Monthly deviations from a customer's baseline level are clipped to this distance in log space.
OUTLIER_DISTANCE = 1


def segment_customers(
    customers: DataFrame, usage: DataFrame, num_segments: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster customers by k-means on the standardized logarithms of their mean data, minutes and SMS."""
    mean_exprs = (
        f"{mean(f'greatest({measure}, 0)')} AS {name}"
        for name, measure in _PROFILE_FEATURES.items()
    )
    churn_flags = customers.selectExpr(
        "customer_id", "is_churned IS TRUE AS is_churned"
    )
    profiles = materialize(
        usage.groupBy("customer_id")
        .agg(*exprs(*mean_exprs))
        .join(churn_flags, "customer_id")
    )

    log_exprs = [f"log1p({name})" for name in _PROFILE_FEATURES]
    stats = profiles.selectExpr(
        *(f"struct(avg({x}), stddev_pop({x}), min({x}) < max({x}))" for x in log_exprs)
    ).first()
    scaled_features = [
        f"({x} - {literal(avg)}) / {literal(stddev)}"
        for x, (avg, stddev, has_variance) in zip(log_exprs, stats)
        if has_variance
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    features_df = with_feature_vector(
        profiles.selectExpr("*", f"{feature_array(scaled_features)} AS features")
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def forecast_data_use(customers: DataFrame, usage: DataFrame, month: date) -> DataFrame:
    """Forecast data usage in `month` for every customer with a value for the previous month.

    A customer's baseline level is the median of their recent months in log space. A linear model trained on
    all earlier months predicts the next deviation from that baseline using the lagged deviations.
    """
    months_ago = f"{month_number(literal(month))} - {month_number('billing_month')}"
    usage_to_date = usage.filter(
        f"billing_month <= {literal(month)} AND day(billing_month) = 1"
    )
    histories = materialize(
        monthly_usage(usage_to_date, "data_used_gb")
        .filter("data_used_gb >= 0")
        .groupBy("customer_id")
        .agg(
            expr(
                f"map_from_entries(collect_list(struct({months_ago}, data_used_gb))) AS gb"
            )
        )
        .join(customers, "customer_id", "left_semi")
    )
    training_df = _build_examples(histories, "filter(map_keys(gb), age -> age > 0)")
    scoring_df = _build_examples(histories, "array(0)")
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(training_df)
            .transform(scoring_df)
        )
    return predictions.selectExpr(
        "customer_id",
        "gb[1] AS previous_gb",
        "gb[0] AS actual_gb",
        "greatest(expm1(level + prediction), 0) AS forecast_gb",
    )


def _build_examples(histories: DataFrame, target_offsets: str) -> DataFrame:
    """Build one example per customer and target month that has a value for the preceding month.

    `target_offsets` is an array expression of keys into the `gb` map, in months before the forecast month.
    """

    def log_gb(lag: int) -> str:
        return f"log1p(gb[target + {lag}])"

    def clipped_deviation(lag: int) -> str:
        deviation = f"{log_gb(lag)} - level"
        return f"sign({deviation}) * least(abs({deviation}), {OUTLIER_DISTANCE})"

    lags = range(1, LAGS + 1)
    examples = (
        histories.selectExpr("*", f"explode({target_offsets}) AS target")
        .filter("gb[target + 1] IS NOT NULL")
        .selectExpr(
            "*",
            f"sort_array(array_compact(array({', '.join(map(log_gb, lags))}))) AS past",
        )
        .selectExpr(
            "*",
            "(get(past, (size(past) - 1) div 2) + get(past, size(past) div 2)) / 2 AS level",
        )
        .selectExpr(
            "*",
            f"{feature_array(map(clipped_deviation, lags))} AS features",
            f"{clipped_deviation(0)} AS label",
        )
    )
    return with_feature_vector(examples)
