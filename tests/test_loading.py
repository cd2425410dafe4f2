"""Tests for bulk loading, store initialization and constraint validation."""

from collections import Counter

import pytest

from keepline.defaults import LOAD_TIME
from keepline.loading import bulk, constraints, customers
from keepline.loading.setup import STARTER_PLANS, initialize
from keepline.schemas import CUSTOMERS, IMPORT_ROWS
from keepline.sources.store import Store
from tests.support.compare import assert_same_rows, collect_by_key
from tests.support.one_by_one import LandingTableState
from tests.support.tables import make_df, read_rows


@pytest.mark.parametrize("query", ["bulk_load"])
def test_report_counts_every_line_once(results, query, data_dir):
    lines = read_rows(data_dir, IMPORT_ROWS)
    outcomes = LandingTableState(data_dir).load(lines)
    input_counts = Counter(line["target_table"] for line in lines)
    counts = Counter(
        (line["target_table"], outcomes[line["line_no"]]) for line in lines
    )
    expected = [
        {"target_table": table, "offered": total}
        | {outcome: counts[table, outcome] for outcome in ("inserted", "rejected")}
        | {"ignored": total - counts[table, "inserted"] - counts[table, "rejected"]}
        for table, total in input_counts.items()
    ]
    assert_same_rows(results(query, data_dir), expected)


@pytest.mark.parametrize("query", ["insert_ignore_customers"])
def test_insert_ignore_keeps_first_customer_per_id_or_email(results, query, data_dir):
    lines = [
        line
        for line in read_rows(data_dir, IMPORT_ROWS)
        if line["target_table"] == "customers"
    ]
    outcomes = LandingTableState(data_dir).load(lines)
    expected = [
        {"line_no": line["line_no"], "customer_id": line["customer_id"]}
        | {
            "email": (line["payload"] or {}).get("email"),
            "outcome": outcomes[line["line_no"]],
        }
        for line in lines
    ]
    assert_same_rows(results(query, data_dir), expected)


def test_load_applies_defaults_and_records_rejected_lines(
    unassisted, awkward_dir, tmp_path
):
    target = Store(unassisted, str(tmp_path), awkward_dir)
    bulk.load_batch(target.read(IMPORT_ROWS), target, LOAD_TIME)

    reference = LandingTableState(awkward_dir)
    outcomes = reference.load(read_rows(awkward_dir, IMPORT_ROWS))
    reference.assert_matches(target.reopen())
    rejected = collect_by_key(target.read(bulk.REJECTED_LINES), "line_no")
    assert {
        n: row["reason"] if row["outcome"] == "ignored" else row["outcome"]
        for n, row in rejected.items()
    } == {n: outcome for n, outcome in outcomes.items() if outcome != "inserted"}


def test_email_deduplication_ignores_case_and_accents_but_not_whitespace(spark):
    # Fake addresses in input order, mapped to whether each duplicates a stored or earlier address.
    is_duplicate = {
        "SØREN@x.example": True,
        "łukasz@x.example": True,
        "Dan@x.example": True,
        "dan@x.example ": False,
    }
    is_duplicate |= {
        "dan@x.example\u00a0": False,
        "dan@x.example\t": False,
        "ĐAN@x.example ": True,
    }
    is_duplicate |= {"dan\x01@x.example": False}
    emails = ("soren@x.example", "lukasz@x.example", "đan@x.example")
    stored_df = make_df(
        spark,
        CUSTOMERS.name,
        [{"customer_id": email, "email": email} for email in emails],
    )
    incoming_rows = [
        {"customer_id": str(n), "age": n, "email": email}
        for n, email in enumerate(is_duplicate)
    ]
    incoming_df = make_df(spark, CUSTOMERS.name, incoming_rows)

    inserted_positions = {
        row.since
        for row in customers.build_customer_lookup(
            stored_df, incoming_df, "age"
        ).collect()
    }
    assert {
        email: n not in inserted_positions for n, email in enumerate(is_duplicate)
    } == is_duplicate


def test_initialized_store_has_starter_plans_and_passes_validation(spark, tmp_path):
    store = Store(spark, str(tmp_path / "tables"))
    for _ in range(2):
        initialize(store, LOAD_TIME)

    plans = collect_by_key(store.read("subscription_plans"), "plan_id")
    assert [plans[plan_id]["plan_name"] for plan_id in sorted(plans)] == [
        plan[0] for plan in STARTER_PLANS
    ]
    report_store = Store(spark, str(tmp_path / "report"))
    assert constraints.validate(store, report_store)
    assert report_store.reopen().notes["constraints_passed"]
