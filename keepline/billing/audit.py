"""Invoice audits: reconciliation against the price list and receivables aging."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from keepline.billing.rating import OVERAGE_RATE, overage_charge
from keepline.functions.numbers import amount, rounded, sum_or_zero
from keepline.functions.sql import case, exprs, literal
from keepline.schemas import CUSTOMER_MONTH

# Aging buckets, in days since the start of the billing month.
AGE_BUCKETS = {
    "due_0_30": "<= 30",
    "due_31_60": "BETWEEN 31 AND 60",
    "due_61_90": "BETWEEN 61 AND 90",
    "due_over_90": "> 90",
}


def reconcile_invoices(
    billable_months: DataFrame,
    invoices: DataFrame,
    overage_rate: Decimal = OVERAGE_RATE,
) -> DataFrame:
    """Compare billable months with staged invoices, before discounts, and return the months with discrepancies."""
    expected_charge = (
        f"{rounded('monthly_fee')} + {rounded(overage_charge(overage_rate))}"
    )
    expected = billable_months.selectExpr(
        *CUSTOMER_MONTH, f"{rounded(expected_charge)} AS expected_amount"
    )
    billed_charge = "coalesce(base_charge, 0BD) + coalesce(overage_charge, 0BD)"
    billed = (
        invoices.filter("customer_id IS NOT NULL AND billing_month IS NOT NULL")
        .groupBy(*CUSTOMER_MONTH)
        .agg(*exprs("count(*) AS invoices", f"sum({billed_charge}) AS billed_amount"))
    )
    finding = case(
        [
            ("expected_amount IS NULL", "'unexpected'"),
            ("invoices IS NULL", "'unbilled'"),
            ("invoices > 1", "'billed_twice'"),
            ("billed_amount != expected_amount", "'amount_differs'"),
        ]
    )
    reconciled = expected.join(billed, CUSTOMER_MONTH, "full").selectExpr(
        *CUSTOMER_MONTH,
        "expected_amount",
        "coalesce(invoices, 0) AS invoices",
        f"{amount('coalesce(billed_amount, 0)')} AS billed_amount",
        f"{finding} AS finding",
    )
    return reconciled.filter("finding IS NOT NULL")


def age_receivables(
    invoices: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Sum each customer's pending and overdue invoices by aging bucket, and include their churn status."""
    age_days = f"datediff({literal(as_of)}, billing_month)"
    unpaid = invoices.filter(
        "payment_status IN ('Pending', 'Overdue') AND customer_id IS NOT NULL"
        " AND billing_month IS NOT NULL AND total_amount IS NOT NULL"
    )
    agg_exprs = exprs(
        "count(*) AS unpaid_invoices",
        "min(billing_month) AS oldest_month",
        *(
            f"{sum_or_zero('total_amount', f'{age_days} {condition}')} AS {bucket}"
            for bucket, condition in AGE_BUCKETS.items()
        ),
        f"{sum_or_zero('total_amount')} AS total_due",
    )
    receivables = unpaid.groupBy("customer_id").agg(*agg_exprs)
    return customers.selectExpr("customer_id", "is_churned").join(
        receivables, "customer_id", "right"
    )
