"""Monthly billing run: generate invoices for service months from the staged landing tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from keepline.functions.dates import months_spanned
from keepline.functions.numbers import rounded
from keepline.functions.rules import data_limit_or_default
from keepline.functions.sql import case, literal
from keepline.operators.keyed import last_per_key
from keepline.plans.customers import get_latest_subscriptions
from keepline.plans.models import Models
from keepline.plans.revenue import monthly_usage
from keepline.schemas import CUSTOMER_MONTH, CUSTOMERS, SUBSCRIPTIONS, USAGE
from keepline.sources.store import Store

# Overage price per GB, fallback fee for customers without a plan, and data limit in GB for unmetered plans.
OVERAGE_RATE = Decimal("10")
DEFAULT_MONTHLY_FEE = Decimal("29.99")
UNMETERED_LIMIT_GB = 999

RATED_INVOICES = "rated_invoices"


def explode_service_months(customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per customer and `billing_month` from sign-up through churn, or through `as_of` if retained."""
    end_date = f"IF(is_churned, churn_date, {literal(as_of)})"
    return customers.selectExpr(
        "*", f"explode({months_spanned('signup_date', end_date)}) AS billing_month"
    )


def build_billable_months(models: Models) -> DataFrame:
    """Return every service month with its data usage and the fee and data limit of the customer's latest plan."""
    latest_subscriptions = get_latest_subscriptions(
        models.staged(SUBSCRIPTIONS), "plan_id"
    )
    plan_terms = latest_subscriptions.join(models.plans, "plan_id").selectExpr(
        "customer_id", "monthly_fee", "data_limit_gb"
    )
    service_months = explode_service_months(
        models.staged(CUSTOMERS).join(plan_terms, "customer_id", "left"), models.as_of
    )
    usage_by_month = monthly_usage(models.staged(USAGE), "data_used_gb")
    return service_months.join(usage_by_month, CUSTOMER_MONTH, "left").selectExpr(
        *CUSTOMER_MONTH,
        f"coalesce(monthly_fee, {literal(DEFAULT_MONTHLY_FEE)}) AS monthly_fee",
        f"{data_limit_or_default('data_limit_gb', UNMETERED_LIMIT_GB)} AS data_limit_gb",
        "coalesce(data_used_gb, 0BD) AS data_used_gb",
    )


def overage_charge(rate: Decimal) -> str:
    """Return a SQL expression for a billable month's unrounded overage charge, prorated for partial gigabytes."""
    return f"(greatest(data_used_gb - data_limit_gb, 0BD) * {literal(rate)})"


def rate_months(
    billable_months: DataFrame,
    billing_inputs: DataFrame,
    overage_rate: Decimal = OVERAGE_RATE,
) -> DataFrame:
    """Price billable months using the latest discount and payment inputs. Amounts are rounded only at the end."""
    valid_inputs = billing_inputs.filter(
        "customer_id IS NOT NULL AND billing_month IS NOT NULL"
    )
    latest_inputs = last_per_key(valid_inputs, CUSTOMER_MONTH, ["input_id"])
    overage = overage_charge(overage_rate)
    discount = "(monthly_fee * coalesce(discount_rate, 0BD))"
    status = case([("is_paid", "'Paid'"), ("is_overdue", "'Overdue'")], "'Pending'")
    return billable_months.join(latest_inputs, CUSTOMER_MONTH, "left").selectExpr(
        *CUSTOMER_MONTH,
        f"{rounded('monthly_fee')} AS base_charge",
        f"{rounded(overage)} AS overage_charge",
        f"{rounded(discount)} AS discount_amount",
        f"{rounded(f'monthly_fee + {overage} - {discount}')} AS total_amount",
        f"{status} AS payment_status",
        "IF(is_paid, payment_date, NULL) AS payment_date",
    )


def run_billing(
    models: Models,
    billing_inputs: DataFrame,
    target: Store,
    overage_rate: Decimal = OVERAGE_RATE,
) -> DataFrame:
    """Invoice every service month up to `models.as_of` and overwrite the output table, partitioned by month."""
    invoices = rate_months(build_billable_months(models), billing_inputs, overage_rate)
    return target.replace(
        RATED_INVOICES, invoices.hint("rebalance", "billing_month"), "billing_month"
    )
