"""Enforce unique ids and emails for new customers, and generate missing customer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keepline.functions.sql import case, literal
from keepline.functions.text import email_dedup_key
from keepline.operators.keyed import union_by_name
from keepline.operators.ordered import number_rows
from keepline.operators.unique_keys import resolve_unique_conflicts
from keepline.plans.staging import exclude_deleted
from keepline.schemas import CUSTOMERS

# The format of generated customer ids, and the pattern that extracts an id's sequence number.
ID_FORMAT = "CUST%06d"
NUMBERED_ID_PATTERN = r"^CUST([0-9]{1,16})\z"


def build_customer_lookup(
    existing_df: DataFrame, incoming_df: DataFrame, order_col: str
) -> DataFrame:
    """Return all customers after inserting incoming rows in `order_col` order, skipping id or email conflicts.

    The columns are `customer_id`, `is_stored`, `was_churned` for existing customers, and `since` for new
    customers, which is the `order_col` value of the row that inserted them.
    """
    key_exprs = ["customer_id", f"{email_dedup_key('email')} AS email"]
    current_df = exclude_deleted(existing_df)
    inserted_df = resolve_unique_conflicts(
        incoming_df.selectExpr(order_col, *key_exprs),
        current_df.selectExpr(*key_exprs),
        order_col,
        ["customer_id", "email"],
    )
    return union_by_name(
        [
            current_df.selectExpr(
                "customer_id", "true AS is_stored", "is_churned <=> 1 AS was_churned"
            ),
            inserted_df.selectExpr(
                "customer_id",
                "false AS is_stored",
                "false AS was_churned",
                f"{order_col} AS since",
            ),
        ]
    )


def customer_exists_at(order_col: str) -> str:
    """Return a SQL predicate that is true if a row's customer exists once that row has been processed.

    The row must be joined to the customer lookup.
    """
    return f"coalesce(is_stored OR since <= {order_col}, false)"


def conflict_reason(order_col: str) -> str:
    """Return a SQL expression for an incoming customer's rejection reason, which is null if it was inserted.

    The row must be joined to the customer lookup.
    """
    return case(
        [
            (f"since = {order_col}", "NULL"),
            (customer_exists_at(order_col), "'id_taken'"),
        ],
        "'email_taken'",
    )


def assign_ids(existing_df: DataFrame, import_df: DataFrame) -> DataFrame:
    """Assign sequential ids to imported customers without one, starting after the highest existing or imported id."""
    number_expr = f"try_cast(regexp_extract(customer_id, {literal(NUMBERED_ID_PATTERN)}) AS bigint)"
    used_ids = union_by_name(
        df.select("customer_id") for df in (existing_df, import_df)
    )
    (max_number,) = used_ids.selectExpr(f"coalesce(max({number_expr}), 0)").first()
    missing_id_df = import_df.filter(
        f"target_table = {literal(CUSTOMERS.name)} AND customer_id IS NULL"
    ).select("line_no")
    return number_rows(
        missing_id_df, "line_no", "customer_number", after=max_number
    ).selectExpr(
        "*", f"format_string({literal(ID_FORMAT)}, customer_number) AS customer_id"
    )
