"""Rebuild the marts and register all models in the catalog under stable names."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keepline.functions.sql import literal, quote
from keepline.operators.keyed import union_by_name
from keepline.plans import revenue, views
from keepline.plans.models import Models
from keepline.schemas import LANDING_TABLES, TABLES_BY_NAME
from keepline.session import run_concurrently
from keepline.sources.scratch import materialize
from keepline.sources.store import Replace, Store

DIMENSION = "dim_customers"
REVENUE_FACT = "fct_monthly_revenue"
CHURN_FACT = "fct_churn_events"
KPI_SUMMARY = "mart_churn_summary"
MARTS = (DIMENSION, REVENUE_FACT, CHURN_FACT, KPI_SUMMARY)

LAYERS = {
    "staging": tuple(f"stg_{table.name}" for table in LANDING_TABLES),
    "intermediate": (
        "int_customers_enriched",
        "int_customer_support_summary",
        "int_customer_network_summary",
    ),
    "marts": MARTS,
}


def build_marts(models: Models, target: Store) -> None:
    """Rebuild the four marts and publish them atomically. On failure, the previous versions remain published.

    Invoices are scanned only for the revenue fact table; the churn fact and KPI summary aggregate that table.
    """
    target.stage(
        {
            DIMENSION: Replace(models.dimension),
            REVENUE_FACT: Replace(models.revenue_fact),
        }
    )
    monthly_df = revenue.monthly_totals_from_fact(target.read(REVENUE_FACT))
    churn_df = revenue.build_churn_fact(
        target.read(DIMENSION), revenue.totals_per_customer(monthly_df)
    )
    target.publish(
        {
            CHURN_FACT: Replace(churn_df),
            KPI_SUMMARY: Replace(revenue.build_kpi_summary(monthly_df)),
        }
    )


def register_views(models: Models) -> None:
    """Register the staging and intermediate models as session-scoped temporary views."""
    staged_dfs = map(models.staged, LANDING_TABLES)
    model_dfs = (
        *staged_dfs,
        models.enriched,
        models.support_summary,
        models.network_summary,
    )
    for name, df in zip(
        LAYERS["staging"] + LAYERS["intermediate"], model_dfs, strict=True
    ):
        df.createOrReplaceTempView(name)


def publish_models(models: Models, marts: Store, prefix: str = "") -> None:
    """Register all models in the catalog, with one namespace per layer, and compute statistics for the marts.

    The views read from the `landing` namespace, which points to the version the marts were built from.
    Sessions that have already read one of these tables see the new version after `REFRESH TABLE`.
    """
    spark = marts.spark
    landing_db, staging_db, intermediate_db, marts_db = (
        quote(prefix + layer) for layer in ("landing", *LAYERS)
    )
    for namespace in (landing_db, staging_db, intermediate_db, marts_db):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {literal(f'{marts.root}/_catalog')}"
        )
    _register_external_tables(marts, MARTS, marts_db, analyze=True)
    _register_external_tables(models.store, TABLES_BY_NAME, landing_db, analyze=False)
    _create_or_alter_views(spark, views.staging_views(landing_db), staging_db)
    _create_or_alter_views(
        spark,
        views.intermediate_views(staging_db, models.as_of, models.scope),
        intermediate_db,
    )


def _register_external_tables(
    store: Store, table_names: Iterable[str], namespace: str, analyze: bool
) -> None:
    """Register a store's tables as external tables, dropping and recreating them only if the schema changed."""
    spark = store.spark

    def register_table(name: str) -> None:
        table = f"{namespace}.{name}"
        location = store.location(name)
        df = store.read(name)
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} already exists and isn't an external table; choose another prefix"
                )
            spark.sql(f"ALTER TABLE {table} SET LOCATION {literal(location)}")
            if spark.table(table).dtypes != df.dtypes:
                spark.sql(f"DROP TABLE {table}")
        schema_ddl = df.schema.toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({schema_ddl}) USING parquet LOCATION {literal(location)}"
        )
        if analyze:
            spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS")

    run_concurrently(
        spark, {name: partial(register_table, name) for name in table_names}
    )


def _create_or_alter_views(
    spark: SparkSession, queries: Mapping[str, str], namespace: str
) -> None:
    """Create or alter views. Existing views are altered because replacing one makes it briefly unavailable."""

    def create_or_alter_view(name: str, query: str) -> None:
        command = (
            "ALTER" if spark.catalog.tableExists(f"{namespace}.{name}") else "CREATE"
        )
        spark.sql(f"{command} VIEW {namespace}.{name} AS {query}")

    run_concurrently(
        spark,
        {
            name: partial(create_or_alter_view, name, query)
            for name, query in queries.items()
        },
    )


def catalog_report(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Report each catalog model's materialization, row count, distinct customers and row count statistic."""

    def describe_model(layer: str, name: str) -> DataFrame:
        relation = f"{quote(prefix + layer)}.{name}"
        (metadata,) = spark.sql(f"DESCRIBE EXTENDED {relation} AS JSON").first()
        df = spark.table(relation)
        metadata = json.loads(metadata)
        customer_count_expr = (
            "count(DISTINCT customer_id)" if "customer_id" in df.columns else "NULL"
        )
        return df.selectExpr(
            f"{literal(name)} AS model",
            f"{literal(layer)} AS layer",
            f"{literal('view' if metadata['type'] == 'VIEW' else 'table')} AS materialized",
            "count(*) AS row_count",
            f"bigint({customer_count_expr}) AS distinct_customers",
            f"bigint({literal(metadata.get('statistics', {}).get('num_rows'))}) AS statistics_rows",
        )

    actions = {
        name: partial(describe_model, layer, name)
        for layer, names in LAYERS.items()
        for name in names
    }
    return union_by_name(run_concurrently(spark, actions).values())


def refresh(models: Models, target: Store, prefix: str = "") -> DataFrame:
    """Rebuild and publish all models, then report each published model's layer, materialization and row count."""
    build_marts(models, target)
    publish_models(models, target, prefix)
    return materialize(
        catalog_report(target.spark, prefix).select(
            "model", "layer", "materialized", "row_count"
        )
    )
