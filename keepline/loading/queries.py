"""Predefined loading and validation queries. Loads write to a scratch store and never modify the input tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keepline.defaults import LOAD_TIME
from keepline.loading import bulk, constraints, contradictions, customers
from keepline.schemas import CUSTOMERS, IMPORT_ROWS
from keepline.sources.store import Store

logger = logging.getLogger(__name__)


def bulk_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Atomically load the import rows into six tables and return row counts by table and outcome."""
    target = Store.scratch(spark, seed=data_dir)
    return bulk.summarize_load(
        bulk.load_batch(target.read(IMPORT_ROWS), target, loaded_at)
    )


def insert_ignore_customers(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Append the imported customers, skipping id or email conflicts, and return each row's outcome."""
    target = Store.scratch(spark, seed=data_dir)
    return bulk.load_customers(target.read(IMPORT_ROWS), target, loaded_at).selectExpr(
        "line_no",
        "customer_id",
        "email",
        "IF(outcome = 'ignored', reason, outcome) AS outcome",
    )


def assign_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the next available ids, in load order, to imported customers without one."""
    store = Store(spark, data_dir)
    return customers.assign_ids(store.read(CUSTOMERS.name), store.read(IMPORT_ROWS))


def validate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the source's not-null, enum, length, precision, unique and foreign key constraints."""
    target = Store.scratch(spark)
    passed = constraints.validate(Store(spark, data_dir), target)
    logger.info("constraints of %s: %s", data_dir, "pass" if passed else "fail")
    return target.read(constraints.VIOLATIONS)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child rows that violate any of the six foreign key constraints."""
    return constraints.find_orphans(Store(spark, data_dir))


def contradictory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that satisfy the source constraints but contradict themselves or their customer's other rows."""
    return contradictions.find(Store(spark, data_dir))
