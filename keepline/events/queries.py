"""Predefined event queries. Events are applied in a scratch store, so the input tables are not modified."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from keepline.defaults import LOAD_TIME
from keepline.events import capture, dispatch, impact, outcomes, single_kind, writes
from keepline.events.feed import get_complete_events, size_tasks_for_events
from keepline.operators.joins import lookup_join
from keepline.operators.keyed import union_by_name
from keepline.plans.staging import exclude_deleted, decode_epoch_columns
from keepline.schemas import (
    BUSINESS_EVENTS,
    CUSTOMERS,
    INVOICES,
    READINGS,
    SUBSCRIPTIONS,
    TICKETS,
    USAGE,
    Table,
)
from keepline.sources.scratch import materialize
from keepline.sources.store import Store


def _run_event_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Store, datetime], object],
) -> Store:
    """Run `job` on the events in `data_dir` and return the scratch store with the resulting tables."""
    target = Store.scratch(spark, seed=data_dir)
    job(target.read(BUSINESS_EVENTS), target, LOAD_TIME)
    return target


def _read_live_rows(tables: Store, table: Table) -> DataFrame:
    return exclude_deleted(tables.read(table.name)).selectExpr(
        *decode_epoch_columns(*table.business_columns)
    )


def _read_added_rows(tables: Store, table: Table) -> DataFrame:
    key, *columns = decode_epoch_columns(*table.business_columns)
    return (
        tables.read(table.name)
        .filter("_event_id IS NOT NULL")
        .selectExpr(key, "_event_id AS event_id", *columns)
    )


def dispatch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a mixed batch of events to the customer tables and return each event's outcome."""
    return (
        _run_event_job(spark, data_dir, dispatch.dispatch)
        .read(dispatch.OUTCOMES)
        .drop("reason")
    )


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events the dispatcher would apply, skip or fail by type, with each type's share of applied events."""
    tables = Store(spark, data_dir)
    events = tables.read(BUSINESS_EVENTS)
    with size_tasks_for_events(events):
        classified_events = outcomes.classify_events(
            events, tables.read(CUSTOMERS.name), tables.read(TICKETS.name)
        )
        return outcomes.with_applied_share(
            materialize(outcomes.count_outcomes(classified_events))
        )


def eligible_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event feed, excluding post-churn events and repeated ticket closes."""
    tables = Store(spark, data_dir)
    return outcomes.filter_eligible_events(
        tables.read(BUSINESS_EVENTS), tables.read(CUSTOMERS.name)
    )


def events_to_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row changes caused by the events as CDC records with before and after images."""
    return capture.read_captured_log(
        _run_event_job(spark, data_dir, capture.dispatch_with_log)
    )


def events_to_risk_scores(
    spark: SparkSession, data_dir: str, as_of: date = LOAD_TIME.date()
) -> DataFrame:
    """Apply the events, rebuild the customer dimension, and return each customer's new and previous risk scores."""
    target = Store.scratch(spark, seed=data_dir)
    signal_columns = (
        "is_churned",
        "plan_type",
        "tickets_last_90d",
        "avg_satisfaction",
        "poor_network_pct",
    )
    rescored = impact.rescore(target.read(BUSINESS_EVENTS), target, as_of, LOAD_TIME)
    return rescored.selectExpr(
        "customer_id", *signal_columns, "churn_risk_score", "previous_score"
    )


def accumulate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usage rows after applying the increments from usage events."""
    return _read_live_rows(
        _run_event_job(spark, data_dir, single_kind.accumulate_usage), USAGE
    )


def append_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices appended by billing events, with source defaults and sequential ids."""
    return _read_added_rows(
        _run_event_job(spark, data_dir, single_kind.append_invoices), INVOICES
    )


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one invoice per customer and month, updating amounts and payment fields but not the base charge."""
    invoices = _run_event_job(spark, data_dir, single_kind.upsert_invoices).read(
        single_kind.MONTHLY_INVOICES
    )
    return invoices.selectExpr(*decode_epoch_columns(*INVOICES.business_columns)).drop(
        INVOICES.key
    )


def append_network_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings appended by network events, with source defaults and sequential ids."""
    return _read_added_rows(
        _run_event_job(spark, data_dir, single_kind.append_readings), READINGS
    )


def apply_ticket_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tickets after applying the open and close events."""
    return _read_live_rows(
        _run_event_job(spark, data_dir, single_kind.apply_ticket_events), TICKETS
    )


def apply_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sign-up with a `customer_inserted` flag and the id of any subscription it created."""
    tables = _run_event_job(spark, data_dir, single_kind.apply_signups)
    signups = get_complete_events(
        tables.read(BUSINESS_EVENTS), "new_customer"
    ).selectExpr(
        "event_id",
        "customer_id",
        "plan_id",
        f"{writes.STORED_PHONE_NUMBER} AS phone_number",
    )
    new_customers = _read_added_rows(tables, CUSTOMERS).selectExpr(
        "event_id", "true AS inserted"
    )
    new_subscriptions = _read_added_rows(tables, SUBSCRIPTIONS).selectExpr(
        "event_id", "subscription_id"
    )
    signup_results = (
        signups.distinct()
        .join(new_customers, "event_id", "left")
        .join(new_subscriptions, "event_id", "left")
    )
    return signup_results.selectExpr(
        "event_id",
        "customer_id",
        "plan_id",
        "inserted IS TRUE AS customer_inserted",
        "subscription_id",
        "phone_number",
    )


def apply_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers left-joined to their subscriptions after applying churn events."""
    tables = Store.scratch(spark, seed=data_dir)
    single_kind.apply_churn(tables.read(BUSINESS_EVENTS), tables)
    customers = _read_live_rows(tables, CUSTOMERS).selectExpr(
        "customer_id", "is_churned", "churn_date", "churn_reason"
    )
    subscriptions = _read_live_rows(tables, SUBSCRIPTIONS).selectExpr(
        "customer_id", "subscription_id", "is_active", "end_date"
    )
    unmatched_customers = customers.join(
        subscriptions.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return union_by_name(
        [
            unmatched_customers,
            lookup_join(
                subscriptions, customers, ["customer_id"], "subscription_id", "inner"
            ),
        ]
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter accounts in the event feed with their approximate delivery counts."""
    return impact.find_heavy_hitters(Store(spark, data_dir).read(BUSINESS_EVENTS))
