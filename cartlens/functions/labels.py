"""Label builders for size classes, parts of the day, gap cohorts and volume bands.

Labels carry their thresholds, so they are generated from the parameters. At
the default parameters they are exactly the labels the reports have always
used; ``CASE``-style first match applies and nulls fall to the last branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default trip size bounds: up to 5 items is an express trip, 6-15 routine.
DEFAULT_TRIP_BOUNDS = (5, 15)
# Default morning and evening hours, inclusive.
DEFAULT_MORNING = (6, 11)
DEFAULT_EVENING = (18, 23)
OTHER_DAYPART = "Other"
# Default gap cohort bounds in days: below 7, 7-14, 15-30, everything else.
DEFAULT_GAP_BOUNDS = (7, 14, 15, 30)
# Default cumulative-volume cuts of the customer bands, in percent.
DEFAULT_PARETO_CUTS = (20, 50, 80)

# Departments reported by the basket penetration analysis: the stored name,
# the reported label and the flag column name.
DEFAULT_FIVE_DEPARTMENTS = (
    ("produce", "Produce", "has_produce"),
    ("dairy eggs", "Dairy & Eggs", "has_dairy"),
    ("snacks", "Snacks", "has_snacks"),
    ("beverages", "Beverages", "has_beverages"),
    ("frozen", "Frozen", "has_frozen"),
)


def trip_labels(bounds: tuple[int, int] = DEFAULT_TRIP_BOUNDS) -> tuple[str, str, str]:
    """Express, routine and stock-up labels for size bounds ``(a, b)``."""
    a, b = bounds
    return (
        f"1. Express (1-{a} items)",
        f"2. Routine ({a + 1}-{b} items)",
        f"3. Stock-up ({b}+ items)",
    )


def trip_type(size: Column, bounds: tuple[int, int] = DEFAULT_TRIP_BOUNDS) -> Column:
    """Trip label of a basket size: up to ``a`` express, up to ``b`` routine, else stock-up."""
    express, routine, stockup = trip_labels(bounds)
    a, b = bounds
    return (
        F.when(size <= a, F.lit(express))
        .when(size.between(a + 1, b), F.lit(routine))
        .otherwise(F.lit(stockup))
    )


def _clock(hour: int) -> str:
    if hour == 0:
        return "12am"
    if hour < 12:
        return f"{hour}am"
    if hour == 12:
        return "12pm"
    return f"{hour - 12}pm"


def daypart_labels(
    morning: tuple[int, int] = DEFAULT_MORNING, evening: tuple[int, int] = DEFAULT_EVENING
) -> tuple[str, str]:
    """Morning and evening labels for inclusive hour ranges."""
    return (
        f"Morning ({_clock(morning[0])}-{_clock(morning[1])})",
        f"Evening ({_clock(evening[0])}-{_clock(evening[1])})",
    )


def daypart(
    hour: Column,
    morning: tuple[int, int] = DEFAULT_MORNING,
    evening: tuple[int, int] = DEFAULT_EVENING,
) -> Column:
    """Part of the day of an hour; null and out-of-range hours are ``Other``."""
    m_label, e_label = daypart_labels(morning, evening)
    return (
        F.when(hour.between(*morning), F.lit(m_label))
        .when(hour.between(*evening), F.lit(e_label))
        .otherwise(F.lit(OTHER_DAYPART))
    )


def gap_cohort_labels(bounds: tuple[int, int, int, int] = DEFAULT_GAP_BOUNDS) -> tuple[str, ...]:
    """Labels of the four gap cohorts for bounds ``(a, b, c, d)``."""
    a, b, c, d = bounds
    return (
        f"1. < {a} Days (High Frequency)",
        f"2. {a}-{b} Days (Weekly)",
        f"3. {c}-{d} Days (Bi-weekly/Monthly)",
        f"4. {d}+ Days (Low Frequency / At Risk)",
    )


def gap_cohort(gap: Column, bounds: tuple[int, int, int, int] = DEFAULT_GAP_BOUNDS) -> Column:
    """Cohort of a gap in days: ``< a``, ``a..b``, ``c..d``, else the last cohort.

    The gap is a decimal, so with the default bounds a value strictly between
    14 and 15 matches neither middle range and lands in the last cohort.
    """
    a, b, c, d = bounds
    l1, l2, l3, l4 = gap_cohort_labels(bounds)
    return (
        F.when(gap < a, F.lit(l1))
        .when(gap.between(a, b), F.lit(l2))
        .when(gap.between(c, d), F.lit(l3))
        .otherwise(F.lit(l4))
    )


def pareto_labels(cuts: tuple[int, int, int] = DEFAULT_PARETO_CUTS) -> tuple[str, str, str, str]:
    """Labels of the four customer volume bands for cumulative cuts in percent."""
    c1, c2, c3 = cuts
    return (
        f"1. Top {c1}% of Volume",
        f"2. Next {c2 - c1}% of Volume ({c1}-{c2}%)",
        f"3. Next {c3 - c2}% of Volume ({c2}-{c3}%)",
        f"4. Bottom {100 - c3}% of Volume",
    )


def pareto_band(running: Column, total: Column, cuts: tuple[int, int, int] = DEFAULT_PARETO_CUTS) -> Column:
    """Band of a customer from its running order total and the overall total.

    ``running <= cut% * total`` is tested exactly, as ``100 * running <= cut * total``.
    """
    l1, l2, l3, l4 = pareto_labels(cuts)
    c1, c2, c3 = cuts
    r = running * F.lit(100)
    return (
        F.when(r <= total * c1, F.lit(l1))
        .when(r <= total * c2, F.lit(l2))
        .when(r <= total * c3, F.lit(l3))
        .otherwise(F.lit(l4))
    )
