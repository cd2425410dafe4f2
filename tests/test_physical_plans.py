"""Check that physical plans have the properties needed to scale to large tables."""

import re

import pytest

from keepline.catalog import QUERIES
from keepline.cdc import sink
from keepline.events.feed import get_complete_events
from keepline.plans.models import Models
from keepline.schemas import BUSINESS_EVENTS, CHANGE_LOG
from keepline.sources.store import Store


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name",
    [
        "billing_reconciliation",
        "best_fit_plan",
        "assign_customer_ids",
        "cdc_tickets_as_of",
        "churn_kpi_rollup",
        "churn_rate_by_segment",
        "eligible_events",
        "risk_score_gains",
        "risk_score_history",
        "signup_cohort_retention",
        "tickets_after_poor_network",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    unassisted, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](unassisted, awkward_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|EvalPython", plan
    )


@pytest.mark.parametrize(
    "name",
    ["sample_active_customers", "sample_open_tickets", "approx_network_percentiles"],
)
def test_samples_and_percentiles_do_not_coalesce_input(
    unassisted, awkward_dir, plan_of, monkeypatch, name
):
    monkeypatch.setattr(
        type(unassisted.range(0)),
        "coalesce",
        lambda *_: pytest.fail("the input was coalesced"),
    )
    assert "Coalesce" not in plan_of(QUERIES[name](unassisted, awkward_dir))


def test_dimension_shuffles_each_table_by_customer_once(
    unassisted, awkward_dir, plan_of
):
    plan = plan_of(Models.at(unassisted, awkward_dir).dimension)
    assert plan.count("hashpartitioning(customer_id") == 4


def test_call_list_applies_per_state_limit_before_shuffle(spark, awkward_dir, plan_of):
    assert "row_number(), 100, Partial" in plan_of(
        QUERIES["retention_call_list"](spark, awkward_dir)
    )


def test_report_prunes_columns_and_pushes_down_filters(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["monthly_revenue_trend"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<billing_month:bigint,total_amount:decimal(10,4),_cdc_op:string>"
        in plan
    )
    assert "PushedFilters: [Not(EqualNullSafe(_cdc_op,d))]" in plan


def test_event_scan_pushes_down_type_filter_and_prunes_nested_fields(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        get_complete_events(Store(spark, awkward_dir).read(BUSINESS_EVENTS), "churn")
    )
    assert "payload:struct<churn_date:date,churn_reason:string>" in plan
    assert "EqualTo(event_type,churn)" in plan


def test_filtering_decoded_records_does_not_reparse_json(spark, awkward_dir, plan_of):
    prepared_df = sink.prepare_batch(Store(spark, awkward_dir).read(CHANGE_LOG))
    filtered_df = prepared_df.filter(
        "reason IS NULL AND op = 'u' AND row_key IS NOT NULL"
    )
    assert plan_of(filtered_df).count("from_json(") == plan_of(prepared_df).count(
        "from_json("
    )
