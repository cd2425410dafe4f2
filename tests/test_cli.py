"""End-to-end CLI tests that use one job's target as the next job's source."""

import shlex
from datetime import date

import pytest

from keepline import cli
from keepline.schemas import CUSTOMERS
from keepline.sources.jdbc import Database
from keepline.sources.store import Store
from tests.support.tables import (
    days,
    make_event,
    make_change_record,
    write_rows,
    write_tables,
)

DAY = date(2024, 1, 1)


def run(command):
    return cli.main(shlex.split(command))


def test_pipeline_runs_from_empty_store_to_mart_query(spark, tmp_path, capsys):
    customer = {
        "first_name": "Ana",
        "last_name": "Vale",
        "signup_date": days(DAY),
        "is_churned": 0,
    }
    feeds_dir = write_tables(
        tmp_path / "feeds",
        change_log=[make_change_record(CUSTOMERS, 1, "C1", customer)],
    )
    landing_dir = tmp_path / "landing"
    marts_dir = tmp_path / "marts"
    inputs_path = f"{feeds_dir}/billing_inputs.parquet"

    assert run(f"init --target {landing_dir}") == 0
    assert (
        run(
            f"replay --log {feeds_dir}/change_log.parquet --target {landing_dir} --tables customers"
        )
        == 0
    )
    assert run(f"validate --source {landing_dir} --target {marts_dir}") == 0
    assert (
        run(
            f"bill --source {landing_dir} --inputs {inputs_path} --target {marts_dir} --as-of 2024-03-15"
        )
        == 0
    )
    assert (
        run(
            f"refresh --source {landing_dir} --target {marts_dir} --as-of 2024-01-31 --prefix from_cli_"
        )
        == 0
    )
    capsys.readouterr()
    statement = "SELECT first_name, churn_risk_score FROM stg_customers JOIN dim_customers USING (customer_id)"
    assert run(f"sql '{statement}' --source {landing_dir} --marts {marts_dir}") == 0

    assert "|Ana|15|" in capsys.readouterr().out.replace(" ", "")
    assert Store(spark, str(marts_dir)).read("rated_invoices").count() == 3


def test_deliver_writes_to_database_and_resync_repairs_replica(spark, tmp_path, capsys):
    changes = [
        make_change_record(CUSTOMERS, 1, "C1", {"loyalty_tier": "Gold"}),
        make_change_record(CUSTOMERS, 2, "C2", "{cut on purpose"),
    ]
    source_rows = [{"row_no": 1, "table_name": "customers", "customer_id": "C2"}]
    feeds_dir = write_tables(
        tmp_path / "feeds", change_log=changes, source_copy=source_rows
    )
    database = Database.default(spark)

    deliver_args = f"--log {feeds_dir}/change_log.parquet --url '{database.url}'"
    assert run(f"deliver {deliver_args} --target {tmp_path}/a --tables customers") == 0
    assert database.read("customers", "customer_id").select(
        "customer_id", "loyalty_tier"
    ).collect() == [("C1", "Gold")]
    assert (
        Store(spark, f"{tmp_path}/a").read("dead_letters").first().reason == "bad_json"
    )
    assert (
        run(
            f"resync --copy {feeds_dir}/source_copy.parquet --replica {tmp_path}/b --tables customers"
        )
        == 0
    )
    assert "|customers|inserted|1|" in capsys.readouterr().out.replace(" ", "")


def test_validation_fails_with_full_report(spark, awkward_dir, tmp_path, capsys):
    assert run(f"validate --source {awkward_dir} --target {tmp_path}") == 1
    report = capsys.readouterr().out
    assert all(
        word in report
        for word in (
            "not_null",
            "enum",
            "length",
            "precision",
            "unique",
            "foreign_key",
            "FAIL",
        )
    )


def test_monitor_stops_after_processing_available_events(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "first.parquet",
        "business_events",
        [make_event(1, "usage"), make_event(2, "usage")],
    )
    assert (
        run(
            f"monitor counts --events {tmp_path}/inbox --target {tmp_path}/views --progress {tmp_path}/state"
        )
        == 0
    )
    assert (
        Store(spark, f"{tmp_path}/views")
        .read("hourly_event_counts")
        .first()
        .running_total
        == 2
    )


def test_unknown_query_exits_and_lists_valid_names(capsys):
    with pytest.raises(SystemExit):
        run("query handsets --source nowhere")
    assert "mart_churn_summary" in capsys.readouterr().err
