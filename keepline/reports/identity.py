"""Identity resolution: link accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keepline.functions.sql import exprs
from keepline.functions.text import clean_email, phone_digits
from keepline.operators.components import connected_components
from keepline.operators.joins import lookup_join
from keepline.sources.scratch import materialize


def build_contact_edges(customers: DataFrame) -> DataFrame:
    """Build edges (a, b) between staged customers who share an email or a phone number.

    Customers sharing a value are all linked to the one with the lowest ID, so the edge count stays linear
    rather than quadratic when a placeholder value appears on many accounts.
    """
    contacts = customers.selectExpr(
        "customer_id AS a",
        f"posexplode(array({clean_email('email')}, {phone_digits('phone_number')})) AS (channel, contact)",
    ).filter("contact != ''")
    contact_groups = contacts.groupBy("channel", "contact").agg(
        *exprs("min(a) AS b", "count(*) AS holders")
    )
    return lookup_join(
        contacts,
        contact_groups.filter("holders > 1"),
        ["channel", "contact"],
        "a",
        "inner",
    ).select("a", "b")


def account_groups(customers: DataFrame) -> DataFrame:
    """Group directly or transitively linked customers and flag churned customers who signed up again.

    A churned customer is flagged `came_back` if another group member signed up on or after their churn date.
    """
    components = connected_components(build_contact_edges(customers)).toDF(
        "customer_id", "component"
    )
    members = materialize(
        components.join(
            customers.selectExpr("customer_id", "signup_date"), "customer_id"
        )
    )
    group_stats = members.groupBy("component").agg(
        *exprs(
            "min(customer_id) AS group_id",
            "count(*) AS group_size",
            "max(struct(signup_date, customer_id)) AS newest",
        )
    )
    members_with_stats = lookup_join(
        members, group_stats, ["component"], "customer_id", "inner"
    )

    # To avoid a self-comparison, compare the latest member with the second-latest and all others with the latest.
    second_latest_signups = (
        members_with_stats.filter("customer_id != newest.customer_id")
        .groupBy(*exprs("newest.customer_id AS customer_id"))
        .agg(*exprs("max(signup_date) AS runner_up_signup"))
    )
    linked_accounts = members_with_stats.join(
        second_latest_signups, "customer_id", "left"
    ).selectExpr(
        "customer_id",
        "group_id",
        "group_size",
        "IF(customer_id = newest.customer_id, runner_up_signup, newest.signup_date) AS other_signup",
    )
    return customers.join(linked_accounts, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(is_churned AND other_signup >= churn_date, false) AS came_back",
    )
