"""Small tables of edge-case data, as dirty as their column types allow.

All data is synthetic, and some JSON is intentionally malformed. Values are drawn from short lists of boundary
values, nulls and extremes, so ties and key collisions are common. The data is skewed: one customer owns a third
of all rows.
"""

from __future__ import annotations

import base64
import random
from datetime import date, timedelta
from decimal import Decimal

from keepline.schemas import (
    CHILD_TABLES,
    CUSTOMERS,
    EVENT_KINDS,
    FIELDS_BY_NAME,
    LANDING_TABLES,
    PLANS,
    Field,
    FieldKind,
    Table,
)
from tests.support.tables import (
    EPOCH,
    FEED_START,
    days,
    make_envelope,
    make_event,
    make_message,
    make_change_record,
)

CUSTOMER_IDS = [f"CUST{number:06d}" for number in range(1, 61)] + [
    "",
    "cust000001",
    "CUST000001 ",
    "ｚ",
    "😀",
]
NEW_IDS = [f"CUST{number}" for number in range(9_000_000, 9_000_030)] + [
    "CUST99999999999999999",
    "CUST9999999\n",
]

_ROW_COUNTS = {
    "subscription_plans": 8,
    "customer_subscriptions": 160,
    "support_tickets": 200,
}
_TEXTS_BY_COLUMN = {
    "email": [
        f"{name}{n}@mail.example"
        for n in range(40)
        for name in ("rene", " rene", "RENÉ", "rené")
    ]
    + ["", " ", "\trene1@mail.example"],
    "phone_number": [
        f"{prefix}{n}" for n in range(90) for prefix in ("+999 (0) 55-", "999055")
    ]
    + ["n/a", "٣٣٣", "+999 000 000 000 000 😀 ext. 12345"],
    "state": ["QA", "QA", "qa", "QB", ""],
    "churn_reason": [
        *(
            "Poor network quality",
            "poor SERVICE",
            "Overpriced",
            "Removed the line",
            "Billing",
            "Other",
            "",
        ),
        "x" * 300 + " relocation",
    ],
}
_DEFAULT_TEXTS = [
    "Ana",
    'Tov "Jr"',
    " padded ",
    "back\\slash\nline",
    "ルミカ",
    "😀" * 50,
    "😀" * 51,
    "",
    "null",
    "${x}",
]
_INTEGERS_BY_COLUMN = {
    "age": [-1, 17, 24, 25, 34, 35, 64, 65],
    "satisfaction_score": [0, 1, 1, 2, 2, 3, 5, 10],
}
_DEFAULT_INTEGERS = [0, 0, 1, 1, 2, 3, 4, 20, 21, -2, 2**31 - 1]
_DECIMALS_BY_COLUMN = {
    "signal_strength": ["-85", "-85.01", "-60.5", "-70", "0", "-9999.99"]
}
_DEFAULT_DECIMALS = [
    "0",
    "0.005",
    "-0.005",
    "2.5",
    "7",
    "9.99",
    "10",
    "10",
    "12.3456",
    "30",
    "-4.445",
    "999999.9999",
]
_MONTHS = [date(2023, month, 1) for month in range(8, 13)] * 3 + [
    date(2024, 1, 1),
    date(2023, 11, 15),
]
_MONTHS += [date(2023, 4, 1), date(2024, 3, 1)]
_DAYS = [
    date(2024, 1, 31) - timedelta(days_ago)
    for days_ago in (-9, 0, 1, 30, 31, 60, 89, 90, 91, 179, 180, 365, 500)
]
_WIRE_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.DECIMAL: "bytes",
    FieldKind.FLAG: "int16",
    FieldKind.ID: "int64",
}
_BAD_VALUES = [
    "unknown",
    "12",
    "A+c",
    "",
    1.5,
    2.0,
    True,
    [],
    {"a": 1},
    2**63,
    "2024-02-30T00:00:00Z",
    "AbMdKQA=",
]
_ADDED_COLUMNS = {
    "tier": ["Gold", "", None],
    "Email": [1, 2],
    "a.b c": [True, 2.5, 3.0, {"z": 1, "a": [None]}],
}


class _RowGenerator(random.Random):
    def maybe(self, value: object, null_probability: float = 0.08) -> object:
        return None if self.random() < null_probability else value

    def customer_id(self) -> str:
        return (
            CUSTOMER_IDS[6]
            if self.random() < 1 / 3
            else self.choice(CUSTOMER_IDS + NEW_IDS[:12])
        )

    def value(self, field: Field) -> object:
        name = field.name
        if name == "customer_id":
            return self.customer_id()
        if field.kind is FieldKind.TEXT:
            enum_values = field.values and [
                *field.values,
                *field.values,
                field.values[0].lower(),
                f"{field.values[1]} ",
            ]
            return self.choice(
                enum_values or _TEXTS_BY_COLUMN.get(name, _DEFAULT_TEXTS)
            )
        if field.kind is FieldKind.DECIMAL:
            return Decimal(
                self.choice(_DECIMALS_BY_COLUMN.get(name, _DEFAULT_DECIMALS))
            )
        if field.kind is FieldKind.DAYS:
            epoch_day = days(self.choice(_MONTHS if name == "billing_month" else _DAYS))
            return (
                self.maybe(epoch_day, 0.5)
                if name in ("churn_date", "end_date")
                else epoch_day
            )
        options = {
            FieldKind.ID: range(1, 11),
            FieldKind.FLAG: [0, 0, 1, 1, 2],
            FieldKind.MILLIS: [-1, 1706400000123],
        }
        return self.choice(
            options.get(field.kind) or _INTEGERS_BY_COLUMN.get(name, _DEFAULT_INTEGERS)
        )

    def keys(self, table: Table) -> list:
        if table is CUSTOMERS:
            return CUSTOMER_IDS
        return [*range(1, _ROW_COUNTS.get(table.name, 500)), -5, 2**53 + 1]

    def row(self, table: Table, key: object) -> dict:
        return {field.name: self.maybe(self.value(field)) for field in table.fields} | {
            table.key: key
        }

    def landing(self, table: Table) -> list[dict]:
        def make_audit_columns() -> dict:
            op = self.choice(["r", "r", "r", "c", "u", "u", "d", "D", None])
            return {
                "_cdc_op": op,
                "_cdc_ts": self.maybe(5),
                "_loaded_at": self.maybe(FEED_START),
            }

        rows = [self.row(table, key) | make_audit_columns() for key in self.keys(table)]
        if table is CUSTOMERS:
            rows[6] |= {"is_churned": 0, "_cdc_op": "r"}
        return rows

    def payload(self) -> dict:
        def make_payload_value(field: Field) -> object:
            value = self.maybe(self.value(field), 0.04)
            return (
                EPOCH + timedelta(value)
                if field.kind is FieldKind.DAYS and value is not None
                else value
            )

        return {
            name: make_payload_value(field)
            for name, field in FIELDS_BY_NAME.items()
            if name != "customer_id"
        }

    def chain(self) -> list[tuple[str, dict]]:
        """Return customers that each conflict with the previous one, alternately on ID and on email."""
        base_fields = {
            "first_name": "Ana",
            "last_name": "Chain",
            "signup_date": date(2024, 1, 30),
            "plan_id": 1,
        }
        return [
            (
                f"LINK{n // 2}",
                base_fields | {"email": f"link{(n + 1) // 2}@mail.example"},
            )
            for n in range(41)
        ]

    def events(self) -> list[dict]:
        event_types = [
            *EVENT_KINDS,
            "usage",
            "usage",
            "usage",
            "support_open",
            "support_close",
            "USAGE",
            "sim_swap",
        ]
        rows = []
        for event_id in [
            *self.sample(range(-300, 200_000), 900),
            2**53 + 1,
            2**53 + 2,
            2**62,
        ]:
            event_type = self.choice(event_types)
            if event_type == "churn" and self.random() < 0.6:
                event_type = "network"
            customer_id = (
                self.choice(CUSTOMER_IDS + NEW_IDS)
                if event_type in ("churn", "new_customer")
                else self.customer_id()
            )
            fields = self.payload() | {
                "ticket_id": self.maybe(self.randrange(130, 260))
            }
            row = make_event(
                event_id, event_type, self.maybe(customer_id, 0.03), **fields
            )
            rows.append(row | {"payload": self.maybe(row["payload"], 0.03)})
        rows += [
            make_event(300_000 + n, "new_customer", key, **fields)
            for n, (key, fields) in enumerate(self.chain())
        ]
        return self.delivered(rows)

    def import_rows(self) -> list[dict]:
        targets = [
            table.name for table in (CUSTOMERS, CUSTOMERS, *CHILD_TABLES, PLANS)
        ] + ["Customers"]
        lines = [
            (self.choice(targets), self.choice(CUSTOMER_IDS + NEW_IDS), self.payload())
            for _ in range(500)
        ]
        lines = [
            (target, self.maybe(key), fields)
            for target, key, fields in lines + lines[:40]
        ]
        lines += [(CUSTOMERS.name, key, fields) for key, fields in self.chain()]
        rows = [
            {
                "line_no": 3 * n - 9,
                "target_table": target,
                "customer_id": key,
                "payload": fields,
            }
            | {"plan_id": fields["plan_id"]}
            for n, (target, key, fields) in enumerate(lines)
        ]
        return self.sample(rows, len(rows))

    def billing_inputs(self) -> list[dict]:
        options = {
            "billing_month": _MONTHS,
            "discount_rate": [
                Decimal(rate) for rate in ("0", "0.0005", "0.1", "-0.5", "9.9999")
            ],
            "is_paid": [True, False],
            "is_overdue": [True, False],
            "payment_date": _DAYS,
        }
        return [
            {"input_id": n, "customer_id": self.maybe(self.customer_id())}
            | {
                name: self.maybe(self.choice(values))
                for name, values in options.items()
            }
            for n in range(500)
        ]

    def on_the_wire(self, field: Field, value: object) -> object:
        if value is None or self.random() < 0.5:
            return value
        if field.kind is FieldKind.DECIMAL:
            unscaled = int(value.scaleb(field.source_digits[1]))
            num_bytes = unscaled.bit_length() // 8 + self.choice([1, 1, 2, 12])
            return base64.b64encode(
                unscaled.to_bytes(num_bytes, "big", signed=True)
            ).decode()
        return (
            self.choice(["2024-01-28T09:30:00Z", "1999-12-31T23:59:59.5Z"])
            if field.kind is FieldKind.MILLIS
            else value
        )

    def image(self, table: Table, key: object) -> dict:
        row = self.row(table, key)
        image = {
            f.name: self.on_the_wire(f, row[f.name])
            for f in table.fields
            if self.random() > 0.03
        }
        if table in (CUSTOMERS, PLANS):
            image |= {
                name: self.choice(values)
                for name, values in _ADDED_COLUMNS.items()
                if self.random() < 0.4
            }
        if self.random() < 0.2:
            image[self.choice(table.columns)] = self.choice(_BAD_VALUES)
        return image

    def change(self, table: Table, key: object) -> str | None:
        image = self.image(table, key)
        field_kinds = {
            name: (
                FIELDS_BY_NAME[name].kind if name in FIELDS_BY_NAME else FieldKind.TEXT
            )
            for name in image
        }
        schema_fields = [
            {"type": _WIRE_TYPES.get(kind, "int32"), "field": name}
            for name, kind in field_kinds.items()
        ]
        schema_fields += self.choice(
            [
                [],
                [],
                [schema_fields[0]],
                [7, {"field": "age", "type": 3}, {"type": "int8"}],
            ]
        )
        if self.random() < 0.3:
            payload = image | self.choice(
                [
                    {},
                    *({"__deleted": flag} for flag in ("true", "false", "false", True)),
                ]
            )
            schema_fields.append({"type": "string", "field": "__deleted"})
        else:
            op = self.choice([*"rccuuuuuddU", None, 1])
            before = self.choice(
                [None, self.image(table, key), image | {table.columns[2]: None}]
            )
            ts_ms = self.choice(
                [1706400000000 + self.randrange(10**9)] * 9
                + [None, "2024-01-29T00:00:00Z", "soon"]
            )
            payload = make_envelope(op, self.maybe(image), before, ts_ms)
            schema_fields = [
                {"type": "struct", "fields": schema_fields, "field": name}
                for name in ("before", "after")
            ]
        text = make_message(
            payload, self.maybe({"type": "struct", "fields": schema_fields})
        )
        malformed = [
            None,
            None,
            text[:-1],
            text + " x",
            f"[{text}]",
            "",
            make_message(None),
            text.replace("payl", "Payl"),
        ]
        return self.choice(malformed) if self.random() < 0.1 else text

    def change_log(self) -> list[dict]:
        rows_by_position = {}
        for _ in range(1200):
            table = self.choice(LANDING_TABLES)
            key = self.choice(
                [
                    *self.keys(table)[-25:],
                    *(NEW_IDS[:3] if table is CUSTOMERS else range(900, 905)),
                ]
            )
            row = make_change_record(
                table,
                self.randrange(40) * 37,
                key,
                self.change(table, key),
                self.randrange(3),
            )
            if self.random() < 0.05:
                bad_keys = [
                    None,
                    "{",
                    *(
                        make_message({table.key: value})
                        for value in (None, "7", 7, 7.5)
                    ),
                    make_message(key),
                ]
                row["record_key"] = self.choice(bad_keys)
            if self.random() < 0.2:
                row["topic"] = self.choice(
                    [
                        table.name,
                        f"other.db.{table.name}",
                        f"db.old_{table.name}",
                        "Customers",
                    ]
                )
            rows_by_position[row["topic"], row["log_partition"], row["log_offset"]] = (
                row
            )
        return self.delivered(list(rows_by_position.values()))

    def source_copy(self, landing: dict[str, list[dict]]) -> list[dict]:
        """Return most landing rows, some modified or duplicated, plus a few that exist only in the source."""
        rows = []
        for table in LANDING_TABLES:
            source_only_rows = [
                self.row(table, key)
                for key in (NEW_IDS[:5] if table is CUSTOMERS else range(903, 908))
            ]
            for row in (
                self.sample(landing[table.name] * 2, len(landing[table.name]) * 3 // 2)
                + source_only_rows
            ):
                if self.random() < 0.2:
                    new_columns = {
                        "loyalty_tier": self.choice(["Gold", "", None]),
                        "latency_ms": self.maybe(7, 0.5),
                    }
                    row = (
                        self.choice([row, self.row(table, self.maybe(row[table.key]))])
                        | new_columns
                    )
                rows.append(
                    row
                    | {
                        "table_name": self.choice([table.name] * 30 + ["Customers"]),
                        "payload": row,
                    }
                )
        return [
            row | {"row_no": n, "payload": self.maybe(row["payload"], 0.02)}
            for n, row in enumerate(rows)
        ]

    def delivered(self, rows: list[dict]) -> list[dict]:
        """Duplicate 10% of the rows and shuffle, simulating out-of-order, at-least-once delivery."""
        rows = rows + self.sample(rows, len(rows) // 10)
        return self.sample(rows, len(rows))


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables, keyed by table name."""
    generator = _RowGenerator(seed)
    landing = {table.name: generator.landing(table) for table in LANDING_TABLES}
    return {
        **landing,
        "business_events": generator.events(),
        "import_rows": generator.import_rows(),
        "billing_inputs": generator.billing_inputs(),
        "change_log": generator.change_log(),
        "source_copy": generator.source_copy(landing),
    }
