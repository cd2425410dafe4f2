"""Tests for decoding, publishing and applying CDC records. Malformed records in this module are intentional."""

from datetime import datetime
from decimal import Decimal

import pytest

from keepline.cdc import evolve, repair, sink, source, verify
from keepline.cdc.decode import decode, decode_table_changes
from keepline.defaults import LOAD_TIME, SNAPSHOT_TIME
from keepline.schemas import (
    CHANGE_LOG,
    CUSTOMERS,
    DECLARED_SCHEMAS,
    LANDING_TABLES,
    READINGS,
    TICKETS,
)
from keepline.sources.feeds import from_kafka
from keepline.sources.jdbc import Database
from keepline.sources.store import Store
from tests.support.compare import assert_same_rows, collect_by_key, collect_rows
from tests.support.tables import (
    make_envelope,
    make_df,
    make_message,
    payload_of,
    read_rows,
    make_change_record,
    write_tables,
)

LATER = datetime(2030, 1, 1)


def make_change_log(spark, *records):
    return make_df(spark, CHANGE_LOG, records)


def make_record_with_schema(payload, **field_schemas):
    """Build a flattened record whose schema declares the given fields."""
    return make_message(
        payload,
        {
            "fields": [
                {"field": name, **schema} for name, schema in field_schemas.items()
            ]
        },
    )


def test_decodes_all_wire_formats(spark):
    cases = [
        ("signal_strength", "/Xc=", Decimal("-64.9")),
        ("signal_strength", "//////////////13", Decimal("-64.9")),
        ("signal_strength", -64.9, Decimal("-64.9")),
        ("data_speed_mbps", "A+c=", Decimal("9.99")),
        ("data_speed_mbps", "AIA=", Decimal("1.28")),
        ("data_speed_mbps", "gA==", Decimal("-1.28")),
        ("data_speed_mbps", 12, Decimal("12")),
        ("created_at", "2024-01-28T09:30:00Z", 1706434200000),
        ("created_at", "1969-12-31T23:59:59.999Z", -1),
        ("created_at", 1706434200123, 1706434200123),
        ("customer_id", ' "ル\\ ', ' "ル\\ '),
    ]
    log_df = make_change_log(
        spark,
        *(
            make_change_record(READINGS, n, n, {name: encoded})
            for n, (name, encoded, _) in enumerate(cases)
        ),
    )
    rows = collect_by_key(decode_table_changes(log_df, READINGS), "nq_id")
    assert [rows[n][name] for n, (name, _, _) in enumerate(cases)] == [
        expected for _, _, expected in cases
    ]


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        (None, "{cut", "bad_key"),
        ("1", {}, "bad_key"),
        (1, "{cut", "bad_json"),
        (1, make_message({}) + "}", "bad_json"),
        (1, "{'payload': {}}", "bad_json"),
        (1, make_envelope("U"), "bad_op"),
        (1, make_envelope("d", after={}), "no_image"),
        (1, make_envelope("c", {}, ts_ms="soon"), "bad_field"),
        (1, {"dropped_calls": "3"}, "bad_field"),
        (1, {"dropped_calls": 2**31}, "bad_field"),
        (1, {"event_date": 10**12}, "bad_field"),
        (1, {"signal_strength": 10000}, "bad_field"),
        (1, {"data_speed_mbps": "AQAAAAAAAAAB"}, "bad_field"),
        (
            1,
            make_envelope("u", {"unknown": []}, before={"dropped_calls": "many"}),
            None,
        ),
        (1, make_envelope("c", {}, ts_ms=None), None),
        (None, None, None),
    ]
    log_df = make_change_log(
        spark,
        *(
            make_change_record(READINGS, n, key, value)
            for n, (key, value, _) in enumerate(cases)
        ),
    )
    reasons = collect_by_key(
        decode(log_df).select("log_offset", "reason"), "log_offset"
    )
    assert [reasons[n]["reason"] for n in range(len(cases))] == [
        reason for _, _, reason in cases
    ]


def test_json_parsing_rejects_trailing_content_and_allows_duplicate_keys(spark):
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ',{"mark":"0"}]} junk',
        "]} junk",
        ",{}",
        " {}",
    ]
    valid_record = make_change_record(READINGS, 0, 1, {"dropped_calls": 1})
    cases = [
        ({"record_value": valid_record["record_value"] + suffix}, "bad_json")
        for suffix in suffixes
    ]
    cases += [
        ({"record_key": valid_record["record_key"] + suffix}, "bad_key")
        for suffix in suffixes
    ]
    cases += [
        (
            {
                "record_value": '{"payload":{"op":"c","after":{"dropped_calls":1},"source":{"a":1,"a":1}}}'
            },
            None,
        ),
        ({"record_value": ' {"mark":[1],"values":2,"error":3,"payload":{}}\n'}, None),
    ]
    fresh_session = spark.newSession()
    log_df = make_change_log(
        fresh_session,
        *(
            valid_record | overrides | {"log_offset": n}
            for n, (overrides, _) in enumerate(cases)
        ),
    )
    reasons = collect_by_key(
        decode(log_df, [READINGS]).select("log_offset", "reason"), "log_offset"
    )
    assert [reasons[n]["reason"] for n in range(len(cases))] == [
        reason for _, reason in cases
    ]


def test_loads_record_with_thousands_of_new_fields(spark, tmp_path):
    new_fields = {f"extra_{n}": str(n) for n in range(2001)}
    target = Store(spark, str(tmp_path))
    sink.replay_log(
        make_change_log(spark, make_change_record(READINGS, 1, 1, new_fields)),
        target,
        LOAD_TIME,
        [READINGS],
    )
    assert new_fields.items() <= collect_rows(target.read(READINGS.name))[0].items()


def test_compacted_log_replay_matches_full_replay(spark, awkward_dir, tmp_path):
    full_store, compacted_store = (
        Store(spark, str(tmp_path / name), awkward_dir) for name in ("whole", "short")
    )
    log_df = full_store.read(CHANGE_LOG)
    tables = [TICKETS, READINGS]
    compacted_df = source.compact_log(log_df, tables)
    sink.replay_log(log_df, full_store, LOAD_TIME, tables)
    sink.replay_log(compacted_df, compacted_store, LOAD_TIME, tables)
    assert compacted_df.count() <= 62
    for table in tables:
        assert_same_rows(
            collect_rows(compacted_store.read(table.name)),
            collect_rows(full_store.read(table.name)),
        )


def test_resync_changes_only_drifted_rows_and_survives_log_replay(spark, tmp_path):
    replica_rows = [
        {
            "nq_id": n,
            "dropped_calls": n,
            "_cdc_op": "d" if n == 4 else "r",
            "_cdc_ts": 5,
        }
        for n in range(1, 5)
    ]
    payloads = [
        (1, {"dropped_calls": 9}),
        (1, {"dropped_calls": 1}),
        (2, {"latency_ms": 20}),
        (4, None),
        (5, {}),
    ]
    source_rows = [
        {"row_no": n, "table_name": READINGS.name, "nq_id": k, "payload": p}
        for n, (k, p) in enumerate(payloads)
    ]
    changes = [
        make_change_record(READINGS, 1, 2, {"dropped_calls": 7}),
        make_change_record(READINGS, 2, 3, {"dropped_calls": 8}),
    ]
    seed_dir = write_tables(
        tmp_path / "seed",
        network_quality=replica_rows,
        source_copy=source_rows,
        change_log=changes,
    )
    replica = Store(spark, str(tmp_path / "replica"), seed_dir)

    actions = []
    for loaded_at in (LOAD_TIME, LATER):
        sink.replay_log(replica.read(CHANGE_LOG), replica, loaded_at, [READINGS])
        actions.append(
            sorted(
                repair.resync(
                    replica.read("source_copy"), replica, loaded_at, [READINGS]
                ).collect()
            )
        )
    assert [row[1:] for row in actions[0]] == [
        ("2", "updated"),
        ("3", "deleted"),
        ("4", "inserted"),
        ("5", "inserted"),
    ]
    assert actions[1] == []
    select_exprs = (
        "nq_id",
        "dropped_calls",
        "latency_ms",
        "_cdc_op",
        "_cdc_ts > 5",
        "_loaded_at IS NOT NULL",
    )
    assert sorted(replica.read(READINGS.name).selectExpr(*select_exprs).collect()) == [
        (1, 1, None, "r", False, False),
        (2, None, 20, "r", True, False),
        (3, 8, None, "d", True, False),
        (4, None, None, "r", True, False),
        (5, None, None, "r", True, True),
    ]


def test_replaying_older_log_does_not_change_rows_or_duplicate_dead_letters(
    spark, tmp_path
):
    older_records = [
        make_change_record(CUSTOMERS, 1, "gone", make_envelope("c", {"email": "a"})),
        make_change_record(CUSTOMERS, 2, "kept", make_envelope("c", {"email": "b"})),
        make_change_record(CUSTOMERS, 3, "kept", "{cut"),
    ]
    newer_records = [
        make_change_record(
            CUSTOMERS, 4, "gone", make_envelope("d", before={"email": "a"})
        ),
        make_change_record(CUSTOMERS, 5, "gone", None),
        make_change_record(CUSTOMERS, 6, "kept", make_envelope("u", {"email": None})),
    ]
    target = Store(spark, str(tmp_path))
    sink.replay_log(
        make_change_log(spark, *newer_records, *older_records),
        target,
        LOAD_TIME,
        [CUSTOMERS, TICKETS],
    )
    sink.replay_log(
        make_change_log(spark, *older_records), target, LATER, [CUSTOMERS, TICKETS]
    )

    customers = collect_rows(target.read("customers").orderBy("customer_id"))
    assert [
        (row["_cdc_op"], row["email"], row["_loaded_at"].year) for row in customers
    ] == [
        ("d", "a", 2024),
        ("u", None, 2024),
    ]
    assert target.read(sink.DEAD_LETTERS).count() == 1
    assert target.read(TICKETS.name).columns[:12] == TICKETS.landing_columns


def test_schema_evolution_uses_declared_types_and_never_changes_them(spark, tmp_path):
    field_schemas = {
        "latency": {"type": "int32"},
        "jitter": {"type": "bytes", "parameters": {"scale": "2"}},
    }
    first = make_change_record(
        READINGS,
        1,
        1,
        make_record_with_schema(
            {"latency": 25, "jitter": "A+c=", "NQ_ID": "x"}, **field_schemas
        ),
    )
    second = make_change_record(
        READINGS,
        2,
        2,
        make_record_with_schema({"latency": "slow"}, latency={"type": "string"}),
    )
    target = Store(spark, str(tmp_path))
    for change in (make_change_record(READINGS, 0, 0, {}), first, second):
        sink.replay_log(make_change_log(spark, change), target, LOAD_TIME, [READINGS])

    readings_df = target.read(READINGS.name)
    assert {("latency", "int"), ("jitter", "decimal(38,2)")} <= set(readings_df.dtypes)
    rows = collect_by_key(readings_df, "nq_id")
    assert [
        (row["latency"], row["jitter"], row[evolve.UNCASTABLE_VALUES])
        for _, row in sorted(rows.items())
    ] == [
        (None, None, None),
        (25, Decimal("9.99"), None),
        (None, None, [("latency", "slow")]),
    ]
    assert [value for name, value in rows[1].items() if name.startswith("NQ_ID_")] == [
        "x"
    ]


def test_late_snapshot_does_not_overwrite_applied_change(spark, tmp_path):
    replica = Store(spark, str(tmp_path))
    sink.replay_log(
        make_change_log(
            spark, make_change_record(TICKETS, -9, 1, {"status": "Closed"})
        ),
        replica,
        LOAD_TIME,
        [TICKETS],
    )
    snapshot_df = make_df(
        spark, TICKETS.name, [{"ticket_id": n, "status": "Open"} for n in (1, 2)]
    )
    sink.load_snapshot(snapshot_df, TICKETS, replica, LOAD_TIME)
    assert sorted(
        replica.read(TICKETS.name).select("ticket_id", "status").collect()
    ) == [(1, "Closed"), (2, "Open")]


@pytest.mark.parametrize("query", ["cdc_initial_snapshot"])
def test_snapshot_records_match_non_deleted_rows(results, query, data_dir):
    expected = {
        (
            f"src1.carrier.{table.name}",
            str(row[table.key]),
            "r",
            row.get("customer_id"),
        ): (
            {table.key: row[table.key]},
            make_envelope("r", {name: row[name] for name in table.columns}),
        )
        for table in LANDING_TABLES
        for row in read_rows(data_dir, table.name)
        if row["_cdc_op"] != "d"
    }
    records = [list(row.values()) for row in results(query, data_dir)]
    assert len(records) == len(expected)
    assert {
        tuple(row[:4]): tuple(map(payload_of, row[4:])) for row in records
    } == expected


def test_sink_rebuilds_tables_from_snapshot(spark, awkward_dir, tmp_path):
    source_store = Store(spark, awkward_dir)
    replica = Store(spark, str(tmp_path))
    log_df = source.publish_snapshot(source_store, replica, SNAPSHOT_TIME).selectExpr(
        "0L AS log_offset", "topic", "0 AS log_partition", "record_key", "record_value"
    )
    sink.replay_log(log_df, replica, LOAD_TIME)
    assert verify.detect_drift(source_store, replica).isEmpty()
    for table in LANDING_TABLES:
        expected_df = source_store.read(table.name).filter(
            "_cdc_op IS DISTINCT FROM 'd'"
        )
        assert_same_rows(
            *(
                collect_rows(df.select(*table.columns))
                for df in (replica.read(table.name), expected_df)
            )
        )


@pytest.mark.parametrize("query", ["cdc_source_publish"])
def test_feeds_preserve_valid_row_images_and_tombstones(results, query, data_dir):
    def get_log_position(row):
        return row["topic"], row["log_partition"], row["log_offset"]

    table_names = {table.name for table in LANDING_TABLES}
    records_by_position = {
        get_log_position(row): row
        for row in read_rows(data_dir, CHANGE_LOG)
        if row["topic"].split(".")[-1] in table_names
    }
    published = results(query, data_dir)
    assert sorted(
        map(get_log_position, published + results("cdc_dead_letters", data_dir))
    ) == sorted(records_by_position)

    for row in published:
        original = records_by_position[get_log_position(row)]
        assert (
            row["is_tombstone"]
            == (original["record_value"] is None)
            == (row["flat_value"] is None)
        )
        if row["is_tombstone"]:
            continue
        image = change = payload_of(original["record_value"])
        op = change.get("op") or ("d" if change.get("__deleted") == "true" else "u")
        if "op" in change:
            image = change["before" if op == "d" else "after"]
        assert payload_of(row["flat_value"]) == image | {
            "__deleted": str(op == "d").lower()
        }
        assert (row["op"], row["is_deleted"], row["customer_id"]) == (
            op,
            op == "d",
            image.get("customer_id"),
        )
        assert [row["row_key"]] == [
            str(key) for key in payload_of(original["record_key"]).values()
        ]


def test_republishing_adds_only_new_records_for_allowed_tables(spark, tmp_path):
    records = [
        make_change_record(TICKETS, 1, 1, {}),
        make_change_record(READINGS, 2, 1, {}),
        make_change_record(TICKETS, 3, 1, "{cut"),
    ]
    target = Store(spark, str(tmp_path))
    source.publish_feeds(make_change_log(spark, *records), target, [TICKETS])
    feeds_df = source.publish_feeds(
        make_change_log(spark, *records, make_change_record(TICKETS, 4, 1, None)),
        target,
        [TICKETS],
    )
    assert sorted(row.log_offset for row in feeds_df.collect()) == [1, 4]
    assert all("/feed.support_tickets/" in path for path in feeds_df.inputFiles())
    assert target.read(sink.DEAD_LETTERS).count() == 1


def test_database_sink_keeps_latest_change_and_first_load_time(spark):
    database = Database.default(spark)

    def deliver(loaded_at, *records):
        sink.deliver(
            decode_table_changes(
                make_change_log(spark, *records), CUSTOMERS, loaded_at
            ),
            CUSTOMERS,
            database,
            1,
        )

    deliver(
        LOAD_TIME,
        make_change_record(CUSTOMERS, 5, "a", {"city": "five"}),
        make_change_record(CUSTOMERS, 6, "b", {"city": "six"}),
    )
    deliver(
        LATER,
        make_change_record(CUSTOMERS, 4, "a", {"city": "four"}),
        make_change_record(CUSTOMERS, 6, "b", {"city": "ル" * 40_000}, 1),
    )
    rows = collect_by_key(database.read("customers", "customer_id"), "customer_id")
    assert {
        key: (row["city"], row["_loaded_at"].year) for key, row in rows.items()
    } == {
        "a": ("five", 2024),
        "b": ("ル" * 40_000, 2024),
    }


def test_database_upsert_is_idempotent_and_adds_new_columns(spark):
    database = Database.default(spark)
    df = spark.range(5).selectExpr("id", "1 AS version")
    database.upsert(df.union(df), "numbers", "id", ["version"])
    database.upsert(
        spark.range(1).selectExpr("id", "2 AS version", "'new' AS note"),
        "numbers",
        "id",
        ["version"],
    )
    assert sorted(database.read("numbers", "id").collect()) == [
        (0, 2, "new"),
        *((n, 1, None) for n in range(1, 5)),
    ]


def test_detect_drift_reports_missing_surplus_and_different_rows(spark, tmp_path):
    def make_store(name, *tickets):
        rows = [
            dict(zip(("ticket_id", "status", "priority", "_cdc_op"), ticket))
            for ticket in tickets
        ]
        return Store(spark, write_tables(tmp_path / name, support_tickets=rows))

    source_store = make_store(
        "source", (1, "Open", None), (2, "Closed", None), (3,), (4, None, None, "d")
    )
    replica = make_store(
        "replica",
        (1, "Open", None, "u"),
        (2, "Open", "Low"),
        (4,),
        (5, None, None, "d"),
    )
    assert sorted(
        verify.detect_drift(source_store, replica, [TICKETS])
        .drop("table_name")
        .collect()
    ) == [
        ("2", "different", "priority,status"),
        ("3", "missing", None),
        ("4", "surplus", None),
    ]


def test_from_kafka_converts_records_to_change_log(spark):
    columns = "key, value, topic, partition, offset, timestamp"
    kafka_df = spark.sql(
        f"VALUES (X'7B7D', CAST(NULL AS binary), 'db.t', 3, 9L, now()) AS records({columns})"
    )
    log_df = from_kafka(kafka_df)
    assert ", ".join(map(" ".join, log_df.dtypes)) == DECLARED_SCHEMAS[CHANGE_LOG]
    assert log_df.drop("logged_at").first() == (9, "db.t", 3, "{}", None)
