"""Column expressions: ratios, Wilson bounds, count text and name folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num, den) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(F.col(num).cast("double") if isinstance(num, str) else num.cast("double"),
                        F.col(den).cast("double") if isinstance(den, str) else den.cast("double"))


def wilson_bounds(k: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Wilson score interval (Wilson, 1927) for ``k`` successes out of ``n``.

    ``(k + z²/2 ∓ z·sqrt(k(n−k)/n + z²/4)) / (n + z²)``; NULL unless n > 0.
    """
    kd, nd = k.cast("double"), n.cast("double")
    z2 = z * z
    margin = F.lit(z) * F.sqrt(kd * (nd - kd) / nd + F.lit(z2 / 4.0))
    centre = kd + F.lit(z2 / 2.0)
    den = nd + F.lit(z2)
    ok = nd > 0
    lo = F.when(ok, (centre - margin) / den)
    hi = F.when(ok, (centre + margin) / den)
    return lo, hi


_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_POSITIVE_TEXT = r"^\+?0*[1-9][0-9]*$"


def count_text_reason(text: Column) -> Column:
    """Why a quantity text is rejected: missing, not_integer, not_positive.

    NULL when the text, trimmed of spaces, is a positive integer of any size.
    """
    t = F.trim(text)
    return (F.when(text.isNull(), F.lit("missing"))
            .when(~t.rlike(_INTEGER_TEXT), F.lit("not_integer"))
            .when(~t.rlike(_POSITIVE_TEXT), F.lit("not_positive")))


def valid_count(text: Column) -> Column:
    """The quantity when the text is a positive integer that fits an int, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_POSITIVE_TEXT), t.try_cast("int"))


def fold_name(name: Column) -> Column:
    """Lower-case a name and strip surrounding Unicode white space."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_win(result: Column) -> Column:
    """True only for the result text exactly 'win' (NULL counts as no win)."""
    return F.coalesce(result == F.lit("win"), F.lit(False))
