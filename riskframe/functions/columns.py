"""Column expressions shared by the operators; all are built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN counts as missing everywhere in the package."""
    return F.when(~F.isnan(c), c)


def missing(c: Column) -> Column:
    """True when a value is null or NaN (for doubles)."""
    return c.isNull() | F.isnan(c)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def predicted_class(score: Column, model_name: Column, threshold: float = 0.5) -> Column:
    """Hard class: boosted models (names starting 'boost') count the threshold as class 1."""
    return (
        F.when(score.isNull(), F.lit(None).cast("int"))
        .when(model_name.startswith("boost"), (score >= threshold).cast("int"))
        .otherwise((score > threshold).cast("int"))
    )


def risk_band(score: Column, threshold: float = 0.5) -> Column:
    """'high' strictly above the threshold, else 'low'; null stays null."""
    return F.when(score > threshold, "high").when(score <= threshold, "low")


def percent_text(score: Column) -> Column:
    """A probability as a percentage with one decimal, such as '73.4%'."""
    return F.when(score.isNotNull(), F.format_string("%.1f%%", score * 100))


def short_decimal(value: Column) -> Column:
    """Shortest decimal text with at least one fractional digit: '63.0', '2.3'."""
    text = value.cast("string")
    return F.when(
        F.isnan(value) | F.lower(text).contains("e") | text.contains("."), text
    ).otherwise(F.concat(text, F.lit(".0")))


_DAY_MICROS = 86_400_000_000


def utc_month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of ``ts``, whatever the session time zone.

    The instant is turned into its UTC day number, truncated to the month as a
    date, and turned back into an instant, all without time-zone conversion.
    """
    epoch = F.lit("1970-01-01").cast("date")
    day = F.date_add(epoch, F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))
    first = F.trunc(day, "month")
    return F.timestamp_micros(F.datediff(first, epoch).cast("bigint") * F.lit(_DAY_MICROS))
