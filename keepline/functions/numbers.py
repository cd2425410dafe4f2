"""Exact arithmetic for money and rates. All rounding is half away from zero."""

from __future__ import annotations


def rounded(value: str, scale: int = 2) -> str:
    """Round a decimal to `scale` places and cast it to decimal(18, scale)."""
    return f"CAST(round({value}, {scale}) AS decimal(18,{scale}))"


def rounded_ratio(total: str, count: str, scale: int = 2) -> str:
    """Return `total / count` rounded to `scale` places, or null if the count is zero.

    The operand types give the quotient a scale of 20. This avoids the intermediate rounding errors that can
    push a decimal `avg` or a double across a rounding boundary.
    """
    return rounded(
        f"try_divide(CAST({total} AS decimal(22,4)), CAST({count} AS decimal(15,0)))",
        scale,
    )


def rounded_mean(value: str, scale: int = 2) -> str:
    """Average the non-null values and round the result to `scale` places."""
    return rounded_ratio(f"sum({value})", f"count({value})", scale)


def ratio(total: str, count: str) -> str:
    """Return `total / count` as a double, or null if the count is zero."""
    return f"try_divide(CAST({total} AS double), CAST({count} AS double))"


def mean(value: str) -> str:
    """Average the values as a double. The sum is exact, so the result is independent of row order."""
    return ratio(f"sum({value})", f"count({value})")


def amount(value: str) -> str:
    """Cast an unrounded total to decimal(20,4)."""
    return f"CAST({value} AS decimal(20,4))"


def sum_or_zero(value: str, condition: str | None = None) -> str:
    """Sum the values, optionally filtered by `condition`, returning zero if there are none."""
    filtered_value = f"IF({condition}, {value}, NULL)" if condition else value
    return amount(f"coalesce(sum({filtered_value}), 0)")
