"""Schemas and source system constraints for the seven landing tables, plus the feed schemas.

Reading, staging, decoding, encoding, defaults and validation are all driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class FieldKind(Enum):
    """The logical type of a column. Dates land as epoch days and timestamps as epoch milliseconds."""

    TEXT = "text"
    INT = "int"
    LONG = "long"
    ID = "id"
    FLAG = "flag"
    DAYS = "days"
    MILLIS = "millis"
    DECIMAL = "decimal"


_LANDING_TYPES = {
    FieldKind.TEXT: "string",
    FieldKind.INT: "int",
    FieldKind.LONG: "bigint",
    FieldKind.ID: "bigint",
    FieldKind.FLAG: "smallint",
    FieldKind.DAYS: "bigint",
    FieldKind.MILLIS: "bigint",
}

# Appended to every landing table: the latest CDC operation and timestamp, and the initial load timestamp.
AUDIT_COLUMNS = {"_cdc_op": "string", "_cdc_ts": "bigint", "_loaded_at": "timestamp"}

# Rows written by events also store the latest event ID. Usage rows created by events store an event count.
EVENT_COLUMNS = ("_event_id", "_event_count")


@dataclass(frozen=True)
class Field:
    """A source column and its source system constraints. The `*_digits` fields are (precision, scale)."""

    name: str
    kind: FieldKind
    required: bool = False
    default: int | str | None = None
    length: int | None = None
    values: tuple[str, ...] = ()
    source_digits: tuple[int, int] | None = None
    landing_digits: tuple[int, int] = (10, 4)
    parent: str | None = None

    @property
    def landing_type(self) -> str:
        """The Spark type of the column in its landing table."""
        if self.kind is FieldKind.DECIMAL:
            precision, scale = self.landing_digits
            return f"decimal({precision},{scale})"
        return _LANDING_TYPES[self.kind]

    @property
    def payload_type(self) -> str:
        """The Spark type of the column in event and import payloads, which use dates rather than epoch days."""
        return "date" if self.kind is FieldKind.DAYS else self.landing_type


@dataclass(frozen=True)
class Table:
    """A landing table. Its first field is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        """The name of the primary key."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """The source columns, excluding the audit columns."""
        return [field.name for field in self.fields]

    @property
    def business_columns(self) -> list[str]:
        """The source columns, excluding the creation and update timestamps."""
        return [
            field.name for field in self.fields if field.kind is not FieldKind.MILLIS
        ]

    @property
    def landing_columns(self) -> list[str]:
        """The source columns followed by the audit columns."""
        return [*self.columns, *AUDIT_COLUMNS]

    @property
    def ddl(self) -> str:
        """The landing schema as a DDL string."""
        types = {
            field.name: field.landing_type for field in self.fields
        } | AUDIT_COLUMNS
        return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


_CUSTOMER_FK = Field(
    "customer_id", FieldKind.TEXT, required=True, length=20, parent="customers"
)
_CREATED_AT = Field("created_at", FieldKind.MILLIS)

CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", FieldKind.TEXT, required=True, length=20),
        Field("first_name", FieldKind.TEXT, required=True, length=50),
        Field("last_name", FieldKind.TEXT, required=True, length=50),
        Field("email", FieldKind.TEXT, length=100),
        Field("phone_number", FieldKind.TEXT, length=20),
        Field("gender", FieldKind.TEXT, values=("Male", "Female", "Other")),
        Field("age", FieldKind.INT),
        Field("state", FieldKind.TEXT, length=50),
        Field("city", FieldKind.TEXT, length=100),
        Field("zip_code", FieldKind.TEXT, length=10),
        Field("signup_date", FieldKind.DAYS, required=True),
        Field("churn_date", FieldKind.DAYS),
        Field("is_churned", FieldKind.FLAG, required=True, default=0),
        Field("churn_reason", FieldKind.TEXT, length=255),
        _CREATED_AT,
        Field("updated_at", FieldKind.MILLIS),
    ),
)

PLANS = Table(
    "subscription_plans",
    (
        Field("plan_id", FieldKind.ID),
        Field("plan_name", FieldKind.TEXT, required=True, length=100),
        Field(
            "plan_type", FieldKind.TEXT, required=True, values=("Prepaid", "Postpaid")
        ),
        Field("monthly_fee", FieldKind.DECIMAL, required=True, source_digits=(8, 2)),
        Field("data_limit_gb", FieldKind.DECIMAL, source_digits=(6, 2)),
        Field("call_minutes", FieldKind.INT),
        Field("sms_limit", FieldKind.INT),
        Field("international", FieldKind.FLAG, default=0),
        _CREATED_AT,
    ),
)

SUBSCRIPTIONS = Table(
    "customer_subscriptions",
    (
        Field("subscription_id", FieldKind.ID),
        _CUSTOMER_FK,
        Field("plan_id", FieldKind.ID, required=True, parent=PLANS.name),
        Field("start_date", FieldKind.DAYS, required=True),
        Field("end_date", FieldKind.DAYS),
        Field("is_active", FieldKind.FLAG, required=True, default=1),
        Field("contract_length", FieldKind.INT),
        Field("auto_renew", FieldKind.FLAG, default=1),
        _CREATED_AT,
    ),
)

USAGE = Table(
    "usage_records",
    (
        Field("usage_id", FieldKind.ID),
        _CUSTOMER_FK,
        Field("billing_month", FieldKind.DAYS, required=True),
        Field("data_used_gb", FieldKind.DECIMAL, default=0, source_digits=(6, 2)),
        Field("call_minutes_used", FieldKind.INT, default=0),
        Field("sms_sent", FieldKind.INT, default=0),
        Field("intl_calls_min", FieldKind.INT, default=0),
        Field("roaming_days", FieldKind.INT, default=0),
        _CREATED_AT,
    ),
)

INVOICES = Table(
    "billing_records",
    (
        Field("bill_id", FieldKind.ID),
        _CUSTOMER_FK,
        Field("billing_month", FieldKind.DAYS, required=True),
        Field("base_charge", FieldKind.DECIMAL, required=True, source_digits=(8, 2)),
        Field("overage_charge", FieldKind.DECIMAL, default=0, source_digits=(8, 2)),
        Field("discount_amount", FieldKind.DECIMAL, default=0, source_digits=(8, 2)),
        Field("total_amount", FieldKind.DECIMAL, required=True, source_digits=(8, 2)),
        Field(
            "payment_status",
            FieldKind.TEXT,
            default="Pending",
            values=("Paid", "Pending", "Overdue", "Waived"),
        ),
        Field("payment_date", FieldKind.DAYS),
        _CREATED_AT,
    ),
)

TICKETS = Table(
    "support_tickets",
    (
        Field("ticket_id", FieldKind.ID),
        _CUSTOMER_FK,
        Field("ticket_date", FieldKind.DAYS, required=True),
        Field(
            "category",
            FieldKind.TEXT,
            required=True,
            values=("Billing", "Network", "Device", "Account", "Other"),
        ),
        Field(
            "priority",
            FieldKind.TEXT,
            default="Medium",
            values=("Low", "Medium", "High", "Critical"),
        ),
        Field(
            "status",
            FieldKind.TEXT,
            default="Open",
            values=("Open", "In Progress", "Resolved", "Closed"),
        ),
        Field("resolution_days", FieldKind.INT),
        Field("satisfaction_score", FieldKind.INT),
        _CREATED_AT,
    ),
)

READINGS = Table(
    "network_quality",
    (
        Field("nq_id", FieldKind.ID),
        _CUSTOMER_FK,
        Field("event_date", FieldKind.DAYS, required=True),
        Field(
            "signal_strength",
            FieldKind.DECIMAL,
            source_digits=(4, 1),
            landing_digits=(6, 2),
        ),
        Field("dropped_calls", FieldKind.INT, default=0),
        Field("data_speed_mbps", FieldKind.DECIMAL, source_digits=(6, 2)),
        Field("outage_minutes", FieldKind.INT, default=0),
        _CREATED_AT,
    ),
)

LANDING_TABLES = (CUSTOMERS, PLANS, SUBSCRIPTIONS, USAGE, INVOICES, TICKETS, READINGS)
CHILD_TABLES = (SUBSCRIPTIONS, USAGE, INVOICES, TICKETS, READINGS)
TABLES_BY_NAME = {table.name: table for table in LANDING_TABLES}

# Columns that share a name share a type, so feeds and change records can be typed by name alone.
FIELDS_BY_NAME = {
    field.name: field for table in LANDING_TABLES for field in table.fields
}

CUSTOMER_MONTH = ["customer_id", "billing_month"]
USAGE_MEASURES = (
    "data_used_gb",
    "call_minutes_used",
    "sms_sent",
    "intl_calls_min",
    "roaming_days",
)


@dataclass(frozen=True)
class EventKind:
    """The required and optional fields of a business event type."""

    required: tuple[str, ...]
    optional: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """All fields of the event type."""
        return self.required + self.optional


EVENT_KINDS = {
    "usage": EventKind(("customer_id", "billing_month"), USAGE_MEASURES),
    "billing": EventKind(
        ("customer_id", "billing_month", "base_charge", "total_amount"),
        ("overage_charge", "discount_amount", "payment_status", "payment_date"),
    ),
    "support_open": EventKind(
        ("customer_id", "ticket_id", "ticket_date", "category"), ("priority",)
    ),
    "support_close": EventKind(
        ("ticket_id",), ("resolution_days", "satisfaction_score")
    ),
    "network": EventKind(
        ("customer_id", "event_date"),
        ("signal_strength", "dropped_calls", "data_speed_mbps", "outage_minutes"),
    ),
    "new_customer": EventKind(
        ("customer_id", "plan_id", "first_name", "last_name", "signup_date"),
        (
            "email",
            "phone_number",
            "gender",
            "age",
            "state",
            "city",
            "zip_code",
            "contract_length",
        ),
    ),
    "churn": EventKind(("customer_id", "churn_date"), ("churn_reason",)),
}

_EVENT_FIELDS = {name for kind in EVENT_KINDS.values() for name in kind.fields}
_EVENT_PAYLOAD = _EVENT_FIELDS - {"customer_id", "ticket_id", "plan_id"}
_IMPORT_ONLY = {
    "is_churned",
    "start_date",
    "end_date",
    "is_active",
    "auto_renew",
    "status",
}


def _payload_type(field_names: set[str]) -> str:
    struct_fields = (
        f"{name}: {field.payload_type}"
        for name, field in FIELDS_BY_NAME.items()
        if name in field_names
    )
    return f"struct<{', '.join(struct_fields)}>"


CHANGE_LOG = "change_log"
BUSINESS_EVENTS = "business_events"
IMPORT_ROWS = "import_rows"
BILLING_INPUTS = "billing_inputs"
SOURCE_COPY = "source_copy"

# Schema drift: columns added to the source after the landing tables were declared, typed as in the source copy.
SOURCE_COPY_EXTRA_COLUMNS = {
    CUSTOMERS.name: {"loyalty_tier": "string"},
    READINGS.name: {"latency_ms": "int"},
}
_SOURCE_COPY_KEYS = {
    table.key: table.fields[0].landing_type for table in LANDING_TABLES
}
_SOURCE_COPY_PAYLOAD = [
    *(
        f"{name}: {field.landing_type}"
        for name, field in FIELDS_BY_NAME.items()
        if name not in _SOURCE_COPY_KEYS
    ),
    *(
        f"{name}: {data_type}"
        for extra_columns in SOURCE_COPY_EXTRA_COLUMNS.values()
        for name, data_type in extra_columns.items()
    ),
]

DECLARED_SCHEMAS = {
    **{table.name: table.ddl for table in LANDING_TABLES},
    CHANGE_LOG: (
        "log_offset bigint, topic string, log_partition int, logged_at timestamp, "
        "record_key string, record_value string"
    ),
    BUSINESS_EVENTS: (
        "event_id bigint, event_ts timestamp, event_type string, customer_id string, ticket_id bigint, "
        f"plan_id bigint, payload {_payload_type(_EVENT_PAYLOAD)}"
    ),
    IMPORT_ROWS: (
        "line_no bigint, target_table string, customer_id string, plan_id bigint, "
        f"payload {_payload_type(_EVENT_PAYLOAD | _IMPORT_ONLY)}"
    ),
    BILLING_INPUTS: (
        "input_id bigint, customer_id string, billing_month date, discount_rate decimal(5,4), "
        "is_paid boolean, is_overdue boolean, payment_date date"
    ),
    SOURCE_COPY: (
        f"row_no bigint, table_name string, {', '.join(map(' '.join, _SOURCE_COPY_KEYS.items()))}, "
        f"payload struct<{', '.join(_SOURCE_COPY_PAYLOAD)}>"
    ),
}
