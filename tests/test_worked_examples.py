"""Check reports against hand-calculated results on a small dataset."""

from datetime import date
from decimal import Decimal

import pytest

from keepline.catalog import QUERIES
from keepline.schemas import TICKETS
from tests.support.compare import collect_rows
from tests.support.tables import days, make_envelope, make_change_record, write_tables

OCT = date(2023, 10, 1)
NOV = date(2023, 11, 1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)


def rows(columns, *records):
    return [
        {
            name: days(v) if isinstance(v, date) else v
            for name, v in zip(columns.split(), row)
        }
        for row in records
    ]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a report runner for data where customer a is billed irregularly, b churns on Nov 30 and c signs up on Jan 1."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        customers=rows(
            "customer_id state signup_date is_churned churn_date",
            ("a", "N", OCT, 0, None),
            ("b", "S", date(2023, 10, 31), 1, date(2023, 11, 30)),
            ("c", "N", JAN, 0, None),
        ),
        subscription_plans=rows("plan_id plan_type monthly_fee", (1, "Prepaid", 10)),
        customer_subscriptions=rows(
            "subscription_id customer_id plan_id start_date is_active",
            (1, "a", 1, OCT, 1),
            (2, "b", 1, OCT, 1),
            (3, "c", 1, JAN, 0),
        ),
        billing_records=rows(
            "bill_id customer_id billing_month base_charge total_amount payment_status",
            (1, "a", JAN, 4, 4, None),
            (2, "a", JAN, 4, 4, None),
            (3, "a", OCT, 10, 10, None),
            (4, "a", NOV, 15, 15, "Overdue"),
            (5, "b", OCT, 10, 10, None),
            (6, "b", NOV, 10, 7, None),
            (7, "b", DEC, 1, 1, None),
            (8, "stranger", None, 2, 2, None),
        ),
        support_tickets=rows(
            "ticket_id ticket_date priority status resolution_days",
            (1, date(2024, 1, 29), "Low", "Closed", 1),
            (2, date(2024, 1, 29), "Low", "Open", None),
            (3, date(2024, 1, 31), "Low", "Closed", 5),
        ),
        change_log=[
            make_change_record(TICKETS, 1, 7, make_envelope("c", {"status": "Open"})),
            # Deliberately truncated, so the next record's before image does not match the ticket's current state.
            make_change_record(TICKETS, 2, 7, "{cut"),
            make_change_record(
                TICKETS,
                3,
                7,
                make_envelope("u", {"status": "Closed"}, {"status": "In Progress"}),
            ),
            make_change_record(TICKETS, 4, 1, make_envelope("c", {})),
            make_change_record(TICKETS, 5, 1, make_envelope("x", {})),
            make_change_record(TICKETS, 6, 1, {"resolution_days": "many"}),
            make_change_record(TICKETS, 7, 8, make_envelope("u", {})),
        ],
    )
    return lambda name: [
        tuple(row.values()) for row in collect_rows(QUERIES[name](spark, data_dir))
    ]


def test_revenue_trend_is_sorted_by_month_nulls_first(report):
    assert report("monthly_revenue_trend") == [
        (None, 2, 1),
        (OCT, 20, 2),
        (NOV, 22, 2),
        (DEC, 1, 1),
        (JAN, 8, 2),
    ]


def test_revenue_movement(report):
    # Columns: month, then opening, new, returning, expansion, contraction, lost and closing revenue.
    assert sorted(report("revenue_movement")) == [
        (OCT, 0, 20, 0, 0, 0, 0, 20),
        (NOV, 20, 0, 0, 5, 3, 0, 22),
        (DEC, 22, 0, 0, 0, 6, 15, 1),
        (JAN, 1, 0, 8, 0, 0, 1, 8),
    ]


def test_cohort_retention(report):
    assert sorted(report("signup_cohort_retention")) == [
        (OCT, 0, 2, 2, 1.0, 20),
        (OCT, 1, 2, 1, 0.5, 22),
        (OCT, 2, 2, 1, 0.5, 1),
        (OCT, 3, 2, 1, 0.5, 8),
        (JAN, 0, 1, 1, 1.0, 0),
    ]


def test_survival_curve_counts_customer_censored_on_churn_day_as_at_risk(report):
    two_thirds = pytest.approx(2 / 3)
    expected_curve = [
        ("Prepaid", 30, 3, 1, 1, two_thirds),
        ("Prepaid", 122, 1, 0, 1, two_thirds),
    ]
    assert sorted(report("tenure_survival_curve")) == expected_curve


def test_projection_applies_observed_churn_rate_each_month(report):
    monthly_counts = [
        {"1": 2 * 0.75**months, "churned": 3 - 2 * 0.75**months} for months in range(13)
    ]
    expected = [
        (n, state, pytest.approx(count))
        for n, counts in enumerate(monthly_counts)
        for state, count in counts.items()
    ]
    assert sorted(report("subscriber_base_projection")) == expected


def test_support_backlog(report):
    assert sorted(
        (day.day, *counts) for day, _, *counts in report("support_backlog_daily")
    ) == [
        (29, 2, 0, 2),
        (30, 0, 1, 1),
        (31, 1, 0, 2),
    ]


def test_rollup_counts_each_customer_once_per_level(report):
    totals = {row[:4]: row[4:] for row in report("churn_kpi_rollup")}
    assert len(totals) == 2 * (6 + 4 + 2 + 1)
    assert totals[7, None, None, None] == (2, 1, 7, 1, 51, 0.5)
    assert totals[6, None, None, "N"] == (1, 0, 4, 1, 33, 0.0)
    assert totals[3, NOV, None, None] == (2, 1, 2, 1, 22, 0.5)
    assert totals[0, DEC, "Prepaid", "S"] == (1, 0, 1, 0, 1, 0.0)


def test_billing_reconciliation(report):
    fee = Decimal(10)
    assert sorted(report("billing_reconciliation")) == [
        ("a", NOV, fee, 1, 15, "amount_differs"),
        ("a", DEC, fee, 0, 0, "unbilled"),
        ("a", JAN, fee, 2, 8, "billed_twice"),
        ("b", DEC, None, 1, 1, "unexpected"),
        ("c", JAN, fee, 0, 0, "unbilled"),
    ]


def test_row_is_stale_only_if_its_latest_changes_were_rejected(report):
    ((*fields, stale_since),) = report("cdc_stale_rows")
    assert (
        fields == [TICKETS.name, "1", 2, 4]
        and stale_since.isoformat() == "2024-01-28T00:35:00"
    )


def test_continuity_breaks(report):
    assert sorted((row[2], *row[-2:]) for row in report("cdc_continuity_breaks")) == [
        (3, "before_differs", "status"),
        (4, "already_exists", None),
        (7, "unknown_row", None),
    ]


def test_contradictory_rows(report):
    assert sorted(report("contradictory_rows")) == [
        ("billing_records", "6", "total_does_not_add_up"),
        ("customer_subscriptions", "3", "inactive_without_end_date"),
        ("customers", "b", "churned_but_subscribed"),
        ("customers", "c", "retained_without_subscription"),
    ]
