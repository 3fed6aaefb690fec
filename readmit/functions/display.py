"""Display columns of the discharge worklist.

Risk tiers have inclusive upper bounds: a score of exactly 0.25 is low.
A null or NaN score has no tier (Spark orders NaN above every number, so
NaN is checked first).  Percentages round up after rounding to 9 places,
so 0.55 (11 votes of 20) shows as 55% rather than 56%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Risk tiers: (inclusive upper bound, tier name, colour), lowest first; scores
# above the last bound are "critical".
RISK_TIERS = [
    (0.25, "low", "#5CB85C"),
    (0.50, "borderline", "#F7D83D"),
    (0.75, "high", "#F9A15A"),
]
TOP_TIER = ("critical", "#FC4133")
TIER_NAMES = [name for _, name, _ in RISK_TIERS] + [TOP_TIER[0]]


def _tier_expr(risk: Column, pick: int) -> Column:
    expr = F.when(risk.isNull() | F.isnan(risk), F.lit(None).cast("string"))
    for bound, name, colour in RISK_TIERS:
        expr = expr.when(risk <= bound, F.lit((name, colour)[pick]))
    return expr.otherwise(F.lit(TOP_TIER[pick]))


def risk_tier(risk: Column) -> Column:
    return _tier_expr(risk, 0)


def risk_colour(risk: Column) -> Column:
    return _tier_expr(risk, 1)


def tier_bounds(level: str) -> tuple[float | None, float | None] | None:
    """(exclusive lower, inclusive upper) bounds of a tier; None for an unknown level."""
    lower = None
    for bound, name, _ in RISK_TIERS:
        if name == level:
            return lower, bound
        lower = bound
    if level == TOP_TIER[0]:
        return lower, None
    return None


def risk_percent(risk: Column) -> Column:
    """Whole percent rounded up, e.g. '55%'; null for null risk."""
    pct = F.ceil(F.round(risk * 100.0, 9)).cast("long")
    return F.when(risk.isNull() | F.isnan(risk), F.lit(None).cast("string")).otherwise(
        F.concat(pct.cast("string"), F.lit("%"))
    )


def date_text(ts: Column) -> Column:
    """'yyyy-MM-dd' text of a timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM-dd")


def score_text(score: Column, places: int = 2) -> Column:
    """A score as fixed-point text with ``places`` decimals (e.g. ``'2.33'``); null stays null."""
    return F.when(score.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(f"%.{places}f", score))
