"""Classify event outcomes as if the events were applied sequentially in `event_id` order.

No sequential replay is needed. A customer has two state transitions, the sign-up and the first churn after it,
and a ticket also has two. Each is a minimum event id per key, which all other events are compared against.
The min aggregation is unaffected by duplicates and reduces hot keys map-side, before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keepline.events.feed import flatten, filter_by_event_type
from keepline.functions.numbers import ratio
from keepline.functions.rules import IS_OPEN
from keepline.functions.sql import case, exprs
from keepline.loading import customers
from keepline.operators.joins import lookup_join, prefilter_by_keys
from keepline.operators.keyed import first_per_key, union_by_name
from keepline.plans.staging import exclude_deleted
from keepline.sources.scratch import materialize

_OUTCOME_COUNTS = {"applied": "applied", "skipped": "skipped", "error": "errors"}

# Skip reason for an event joined to its customer's lifecycle, or null if the customer is eligible.
_CUSTOMER_SKIP_REASON = case(
    [
        (f"NOT {customers.customer_exists_at('event_id')}", "'unknown_customer'"),
        ("was_churned OR churned_by < event_id", "'customer_churned'"),
    ]
)
_REASON = case(
    [
        ("problem IS NOT NULL", "problem"),
        ("event_type = 'new_customer'", customers.conflict_reason("event_id")),
        ("moves_ticket", "NULL"),
        ("event_type = 'support_close'", "'ticket_not_open'"),
        (
            "event_type = 'support_open'",
            f"coalesce({_CUSTOMER_SKIP_REASON}, 'ticket_taken')",
        ),
    ],
    _CUSTOMER_SKIP_REASON,
)
_OUTCOME = case(
    [("problem IS NOT NULL", "'error'"), ("reason IS NOT NULL", "'skipped'")],
    "'applied'",
)


def _get_lifecycle_events(flat_events: DataFrame) -> dict[str, DataFrame]:
    """Return complete, deduplicated events of the four types that other events depend on, in a single scan."""
    event_types = ("new_customer", "churn", "support_open", "support_close")
    events = filter_by_event_type(flat_events.filter("problem IS NULL"), *event_types)
    events = materialize(
        events.selectExpr(
            "event_id", "event_type", "customer_id", "ticket_id", "email"
        ).distinct()
    )
    return {
        event_type: events.filter(f"event_type = '{event_type}'")
        for event_type in event_types
    }


def _with_effective_churn(
    customer_lookup: DataFrame, churn_events: DataFrame
) -> DataFrame:
    """Add `churned_by`, the id of the churn event that takes effect, to the customer lookup."""
    first_churns = (
        lookup_join(churn_events, customer_lookup, ["customer_id"], "event_id", "inner")
        .filter(f"{customers.customer_exists_at('event_id')} AND NOT was_churned")
        .groupBy("customer_id")
        .agg(expr("min(event_id) AS churned_by"))
    )
    return materialize(customer_lookup.join(first_churns, "customer_id", "left"))


def effective_ticket_events(
    stored_tickets: DataFrame, open_events: DataFrame, close_events: DataFrame
) -> DataFrame:
    """Return the `event_id` of the first open per unused ticket id and of the first close per open ticket."""
    ticket_ids = union_by_name(
        events.select("ticket_id") for events in (open_events, close_events)
    )
    stored = prefilter_by_keys(
        exclude_deleted(stored_tickets).select("ticket_id", "status"),
        ticket_ids,
        ["ticket_id"],
    )
    first_opens = open_events.groupBy("ticket_id").agg(
        expr("min(event_id) AS opened_by")
    )
    open_tickets = materialize(
        union_by_name(
            [
                first_opens.join(stored, "ticket_id", "left_anti"),
                stored.filter(IS_OPEN).select("ticket_id"),
            ]
        )
    )
    first_closes = (
        lookup_join(close_events, open_tickets, ["ticket_id"], "event_id", "inner")
        .filter("opened_by IS NULL OR opened_by < event_id")
        .groupBy("ticket_id")
        .agg(expr("min(event_id) AS event_id"))
    )
    open_event_ids = open_tickets.filter("opened_by IS NOT NULL").selectExpr(
        "opened_by AS event_id"
    )
    return union_by_name([open_event_ids, first_closes.select("event_id")])


def classify_events(
    events: DataFrame, stored_customers: DataFrame, stored_tickets: DataFrame
) -> DataFrame:
    """Flatten and deduplicate events, adding `outcome` (applied, skipped or error) and its `reason`.

    `has_customer` indicates whether the customer exists after the event. If so, a rejected sign-up still
    creates its subscription.
    """
    flat_events = flatten(events)
    lifecycle_events = _get_lifecycle_events(flat_events)
    customer_lookup = customers.build_customer_lookup(
        stored_customers, lifecycle_events["new_customer"], "event_id"
    )
    lifecycles = _with_effective_churn(
        prefilter_by_keys(
            customer_lookup, flat_events.select("customer_id"), ["customer_id"]
        ),
        lifecycle_events["churn"],
    )
    open_events = lookup_join(
        lifecycle_events["support_open"],
        lifecycles,
        ["customer_id"],
        "event_id",
        "inner",
    )
    ticket_transitions = effective_ticket_events(
        stored_tickets,
        open_events.filter(f"{_CUSTOMER_SKIP_REASON} IS NULL"),
        lifecycle_events["support_close"],
    ).selectExpr("event_id", "true AS moves_ticket")

    # Only ticket events need the join on event id; all other events bypass it.
    is_ticket_event = "event_type IN ('support_open', 'support_close')"
    ticket_events = flat_events.filter(is_ticket_event).join(
        ticket_transitions, "event_id", "left"
    )
    all_events = union_by_name(
        [ticket_events, flat_events.filter(f"NOT {is_ticket_event}")]
    )
    return (
        lookup_join(
            all_events,
            lifecycles,
            ["customer_id"],
            "event_id",
            keys_like=flat_events,
            distinct=True,
        )
        .selectExpr(
            *flat_events.columns,
            f"{_REASON} AS reason",
            f"{customers.customer_exists_at('event_id')} AS has_customer",
        )
        .selectExpr("* EXCEPT (problem)", f"{_OUTCOME} AS outcome")
    )


def count_outcomes(
    classified_events: DataFrame, column: str = "outcome", sign: int = 1
) -> DataFrame:
    """Count the applied, skipped and failed events per type."""
    counts = (
        f"{sign} * count_if({column} = '{outcome}') AS {name}"
        for outcome, name in _OUTCOME_COUNTS.items()
    )
    return classified_events.groupBy("event_type").agg(*exprs(*counts))


def merge_outcome_counts(*counts: DataFrame) -> DataFrame:
    """Sum multiple `count_outcomes` results by event type."""
    sums = (f"sum({name}) AS {name}" for name in _OUTCOME_COUNTS.values())
    return union_by_name(counts).groupBy("event_type").agg(*exprs(*sums))


def with_applied_share(counts: DataFrame) -> DataFrame:
    """Add each event type's share of all applied events to a `count_outcomes` result."""
    return counts.withColumn(
        "all_applied", counts.selectExpr("sum(applied)").scalar()
    ).selectExpr(*counts.columns, f"{ratio('applied', 'all_applied')} AS applied_share")


def filter_eligible_events(events: DataFrame, stored_customers: DataFrame) -> DataFrame:
    """Return complete, deduplicated events, excluding post-churn events and repeated ticket closes.

    Unlike `classify_events`, this doesn't check that the customer or ticket exists.
    """
    columns = ["event_id", "event_ts", "event_type", "customer_id", "ticket_id"]
    complete_events = flatten(events).filter("problem IS NULL").selectExpr(*columns)
    churned = (
        exclude_deleted(stored_customers)
        .filter("is_churned = 1")
        .selectExpr("customer_id", "true AS was_churned")
    )
    churn_cutoffs = (
        union_by_name(
            [
                complete_events.filter("event_type = 'churn'").select(
                    "customer_id", "event_id"
                ),
                churned,
            ]
        )
        .groupBy("customer_id")
        .agg(
            *exprs("min(event_id) AS churned_by", "bool_or(was_churned) AS was_churned")
        )
    )
    customer_events = complete_events.filter(
        "event_type NOT IN ('new_customer', 'support_close')"
    )
    events_with_cutoffs = lookup_join(
        customer_events.distinct(),
        churn_cutoffs,
        ["customer_id"],
        "event_id",
        keys_like=customer_events,
    )
    return union_by_name(
        [
            events_with_cutoffs.filter(
                "(was_churned OR churned_by < event_id) IS NOT TRUE"
            ).selectExpr(*columns),
            complete_events.filter("event_type = 'new_customer'").distinct(),
            first_per_key(
                complete_events.filter("event_type = 'support_close'"),
                ["ticket_id"],
                ["event_id"],
            ),
        ]
    )
