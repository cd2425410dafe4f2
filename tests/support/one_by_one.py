"""Row-by-row reference implementation of the write rules in plain Python, used to verify the set-based jobs."""

from __future__ import annotations

import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from keepline.schemas import (
    CUSTOMERS,
    EVENT_KINDS,
    INVOICES,
    LANDING_TABLES,
    PLANS,
    READINGS,
    SUBSCRIPTIONS,
    TABLES_BY_NAME,
    TICKETS,
    USAGE,
    USAGE_MEASURES,
    Table,
)
from keepline.sources.store import Store
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import days, read_rows


def _normalize_email(email: str) -> str:
    return "".join(
        c
        for c in unicodedata.normalize("NFD", email.lower())
        if unicodedata.category(c) != "Mn"
    )


def _fields(row: dict) -> dict:
    flattened = row | (row["payload"] or {})
    return {
        name: days(value) if type(value) is date else value
        for name, value in flattened.items()
    }


class LandingTableState:
    """In-memory state of the landing tables: non-deleted rows, indexed by table and primary key."""

    def __init__(self, data_dir: str):
        rows_by_table = {
            table: read_rows(data_dir, table.name) for table in LANDING_TABLES
        }
        self.rows = {
            t: {row[t.key]: row for row in rows if row["_cdc_op"] != "d"}
            for t, rows in rows_by_table.items()
        }
        self._last_ids = {
            t: max((row[t.key] for row in rows), default=0)
            for t, rows in rows_by_table.items()
        }
        self.subscribed_by: dict[int, int] = {}

    def assert_matches(self, store: Store, with_generated_ids: bool = True) -> None:
        """Assert that the store's non-deleted rows match this state exactly."""
        for table, rows in self.rows.items():
            columns = table.business_columns[
                0 if with_generated_ids or table in (CUSTOMERS, PLANS, TICKETS) else 1 :
            ]
            actual_df = store.read(table.name).filter("_cdc_op IS DISTINCT FROM 'd'")
            expected = [{name: row[name] for name in columns} for row in rows.values()]
            assert_same_rows(collect_rows(actual_df.selectExpr(*columns)), expected)

    def _insert(self, table: Table, fields: dict) -> dict:
        row = {
            f.name: f.default if fields.get(f.name) is None else fields[f.name]
            for f in table.fields
        }
        if row[table.key] is None:
            row[table.key] = self._last_ids[table] = self._last_ids[table] + 1
        self.rows[table][row[table.key]] = row
        return row

    def _find(self, table: Table, **wanted: object) -> list[dict]:
        return [
            row for row in self.rows[table].values() if wanted.items() <= row.items()
        ]

    def _insert_customer(self, fields: dict) -> str:
        emails = {
            _normalize_email(row["email"])
            for row in self.rows[CUSTOMERS].values()
            if row["email"] is not None
        }
        if fields["customer_id"] in self.rows[CUSTOMERS]:
            return "id_taken"
        if (
            fields.get("email") is not None
            and _normalize_email(fields["email"]) in emails
        ):
            return "email_taken"
        self._insert(CUSTOMERS, fields)
        return "inserted"

    def dispatch(self, events: list[dict]) -> dict[int, str]:
        """Deduplicate events, apply them in event ID order, and return the outcome of each."""
        events_by_id = {row["event_id"]: row for row in events}
        return {
            event_id: self._dispatch(_fields(events_by_id[event_id]))
            for event_id in sorted(events_by_id)
        }

    def _dispatch(self, event: dict) -> str:
        kind = EVENT_KINDS.get(event["event_type"])
        if kind is None or any(event.get(name) is None for name in kind.required):
            return "error"
        fields = {name: event.get(name) for name in ("event_id", *kind.fields)}
        if event["event_type"] not in ("new_customer", "support_close"):
            customer = self.rows[CUSTOMERS].get(fields["customer_id"])
            if customer is None or customer["is_churned"] == 1:
                return "skipped"
        return (
            "applied"
            if getattr(self, f"_on_{event['event_type']}")(fields)
            else "skipped"
        )

    def _on_usage(self, fields: dict) -> bool:
        usage_key = {name: fields[name] for name in ("customer_id", "billing_month")}
        row = max(
            self._find(USAGE, **usage_key) or [self._insert(USAGE, usage_key)],
            key=lambda r: r["usage_id"],
        )
        fields["data_used_gb"] = Decimal(fields["data_used_gb"] or 0).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        row.update(
            {name: (row[name] or 0) + (fields[name] or 0) for name in USAGE_MEASURES}
        )
        return True

    def _on_billing(self, fields: dict) -> bool:
        return bool(self._insert(INVOICES, fields))

    def _on_network(self, fields: dict) -> bool:
        return bool(self._insert(READINGS, fields))

    def _on_support_open(self, fields: dict) -> bool:
        return fields["ticket_id"] not in self.rows[TICKETS] and bool(
            self._insert(TICKETS, fields)
        )

    def _on_support_close(self, fields: dict) -> bool:
        ticket = self.rows[TICKETS].get(fields["ticket_id"], {})
        if ticket.get("status") not in ("Open", "In Progress"):
            return False
        ticket.update(fields, status="Closed")
        return True

    def _on_new_customer(self, fields: dict) -> bool:
        phone = fields["phone_number"]
        outcome = self._insert_customer(fields | {"phone_number": phone and phone[:20]})
        if (
            fields["customer_id"] in self.rows[CUSTOMERS]
            and fields["plan_id"] in self.rows[PLANS]
        ):
            subscription = self._insert(
                SUBSCRIPTIONS, fields | {"start_date": fields["signup_date"]}
            )
            self.subscribed_by[fields["event_id"]] = subscription["subscription_id"]
        return outcome == "inserted"

    def _on_churn(self, fields: dict) -> bool:
        self.rows[CUSTOMERS][fields["customer_id"]].update(fields, is_churned=1)
        for subscription in self._find(
            SUBSCRIPTIONS, customer_id=fields["customer_id"], is_active=1
        ):
            subscription.update(is_active=0, end_date=fields["churn_date"])
        return True

    def load(self, lines: list[dict]) -> dict[int, str]:
        """Load import lines, customers first, and return each outcome: 'inserted', 'rejected' or a skip reason."""
        sorted_lines = sorted(
            lines,
            key=lambda line: (line["target_table"] != CUSTOMERS.name, line["line_no"]),
        )
        return {line["line_no"]: self._load(_fields(line)) for line in sorted_lines}

    def _load(self, line: dict) -> str:
        table = TABLES_BY_NAME.get(line["target_table"], PLANS)
        if table is PLANS or any(
            f.required and f.default is None and line.get(f.name) is None
            for f in table.fields
        ):
            return "rejected"
        if table is CUSTOMERS:
            return self._insert_customer(line)
        if line["customer_id"] not in self.rows[CUSTOMERS]:
            return "unknown_customer"
        if table is SUBSCRIPTIONS and line["plan_id"] not in self.rows[PLANS]:
            return "unknown_plan"
        if table is USAGE and self._find(
            USAGE, customer_id=line["customer_id"], billing_month=line["billing_month"]
        ):
            return "month_taken"
        self._insert(table, line)
        return "inserted"
