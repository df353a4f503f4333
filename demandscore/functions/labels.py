"""Winner labels for the two forecasts and their presentation rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATS = "Stats Model"
MARKETING = "Marketing"
TIE = "Tie"


def winner_label(stats: Column, marketing: Column, mode: str, names: tuple[str, str] = (STATS, MARKETING)) -> Column:
    """The better side's name, 'Stats Model' or 'Marketing' unless given, or 'Tie'; NULL when either value is NULL.

    mode 'closest_to_one' compares distances to 1 (accuracy ratio), 'lower' prefers the lower
    value (WAPE) and 'higher' the higher one.  Ties are exact.
    """
    if mode == "closest_to_one":
        s, m = F.abs(stats - F.lit(1.0)), F.abs(marketing - F.lit(1.0))
        stats_better = s < m
    elif mode == "lower":
        s, m = stats, marketing
        stats_better = s < m
    elif mode == "higher":
        s, m = stats, marketing
        stats_better = s > m
    else:
        raise ValueError(f"unknown winner mode {mode!r}")
    return (
        F.when(stats.isNull() | marketing.isNull(), F.lit(None).cast("string"))
        .when(s == m, F.lit(TIE))
        .when(stats_better, F.lit(names[0]))
        .otherwise(F.lit(names[1]))
    )


def winner_rank(label: Column) -> Column:
    """0 for the model, 1 for marketing, 2 for a tie or no result."""
    return (
        F.when(label == F.lit(STATS), F.lit(0))
        .when(label == F.lit(MARKETING), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def bu_label(bu_name: Column, bu_code: Column) -> Column:
    """Business-unit heading: the name followed by the code in brackets, e.g. 'North (D100)'."""
    return F.format_string("%s (%s)", bu_name, bu_code)
