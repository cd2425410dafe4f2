"""Business rules shared across jobs: bands, categories, thresholds and the risk score."""

from __future__ import annotations

from dataclasses import dataclass

from keepline.functions.dates import month_start
from keepline.functions.sql import case, literal, literals

# Age bands keyed by exclusive upper bound. All other ages, including null, fall into the last band.
AGE_BANDS = {25: "18-24", 35: "25-34", 45: "35-44", 55: "45-54", 65: "55-64"}
LAST_AGE_BAND = "65+"

# Churn categories and their keywords, in match order.
CHURN_CATEGORIES = {
    "Price / Competitor": ("price", "competitor"),
    "Network Quality": ("network", "quality"),
    "Customer Service": ("service", "support"),
    "Relocation": ("relocation", "move"),
    "Financial": ("financial", "billing"),
}
OTHER_CHURN_CATEGORY = "Other"

# Unresolved ticket statuses, and the points that a ticket of each priority adds to the priority score.
OPEN_STATUSES = ("Open", "In Progress")
PRIORITY_POINTS = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}
RECENT_TICKET_DAYS = 90

IS_OPEN = f"status IN ({literals(OPEN_STATUSES)})"
IS_OVERDUE = "payment_status <=> 'Overdue'"
IS_CHURN_MONTH = f"coalesce(is_churned AND {month_start('churn_date')} = {month_start('billing_month')}, false)"

# The five terms of the churn risk score, in points. A null signal contributes zero.
RISK_TERMS = {
    "tickets": "least(5 * coalesce(tickets_last_90d, 0), 25)",
    "network": "least(0.5 * coalesce(poor_quality_pct, 0), 25)",
    "satisfaction": "10 * greatest(3 - avg_satisfaction, 0)",
    "tenure": case([("tenure_days < 90", "15"), ("tenure_days < 180", "8")], "0"),
    "prepaid": "IF(plan_type = 'Prepaid', 5, 0)",
}
RISK_SCORE = f"CAST(round(least({' + '.join(RISK_TERMS.values())}, 100)) AS int)"


@dataclass(frozen=True)
class NetworkThresholds:
    """The worst acceptable values for a network reading; anything worse is poor quality."""

    signal_strength: int = -85
    data_speed_mbps: int = 10
    dropped_calls: int = 3
    outage_minutes: int = 20

    @property
    def is_poor(self) -> str:
        """Predicate for readings that violate any threshold. Null metrics are not violations."""
        return (
            f"coalesce(signal_strength < {self.signal_strength} OR data_speed_mbps < {self.data_speed_mbps}"
            f" OR dropped_calls > {self.dropped_calls} OR outage_minutes > {self.outage_minutes}, false)"
        )


NETWORK_THRESHOLDS = NetworkThresholds()


def age_band(age: str) -> str:
    """Map an age to its band label."""
    branches = (
        (f"{age} < {upper_bound}", literal(label))
        for upper_bound, label in AGE_BANDS.items()
    )
    return case(branches, literal(LAST_AGE_BAND))


def churn_category(reason: str) -> str:
    """Map a free-text reason to the first category with a keyword match (case-insensitive substring)."""
    branches = (
        (f"{reason} RLIKE '(?iu){'|'.join(keywords)}'", literal(category))
        for category, keywords in CHURN_CATEGORIES.items()
    )
    return case(branches, literal(OTHER_CHURN_CATEGORY))


def tenure_days(as_of: str) -> str:
    """Return the days from sign-up to the churn date, or to `as_of` if the churn date is null."""
    return f"datediff(coalesce(churn_date, {as_of}), signup_date)"


def is_recent_ticket(as_of: str) -> str:
    """Return a predicate for tickets dated on `as_of` or in the preceding 90 days."""
    return f"datediff({as_of}, ticket_date) BETWEEN 0 AND {RECENT_TICKET_DAYS}"


def is_customer_on(day: str) -> str:
    """Return a predicate for customers who had signed up and not yet churned by the end of `day`."""
    return f"(signup_date <= {day} AND (churn_date IS NULL OR churn_date > {day}))"


def data_limit_or_default(limit: str, default_limit: int) -> str:
    """Return a plan's data limit, or `default_limit` for unmetered plans (a null or zero limit)."""
    return f"IF({limit} != 0, {limit}, CAST({default_limit} AS decimal(10,4)))"
