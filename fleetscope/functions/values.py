"""Parsing and guarding of metric values.

Scrapers deliver values as exposition text.  ``parse_value_text`` is the single
place that decides what counts as a number, so every job agrees on which samples
are valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number, with an optional sign.  Hex, thousands
# separators and other forms are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Spellings read as infinities, in any letter case.
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"
# Leading and trailing white space is ignored.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_value_text(text) -> Column:
    """Exposition text to double.

    Surrounding white space is removed.  Decimal and scientific numbers parse,
    ``inf``/``+inf``/``-inf``/``infinity`` (any case) give infinities, and
    everything else (``nan``, empty, null, junk) gives null.
    """
    t = F.regexp_replace(_col(text), EDGE_SPACE_PATTERN, "")
    lowered = F.lower(t)
    return (
        F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
        .when(lowered.rlike(INFINITY_PATTERN),
              F.when(t.startswith("-"), F.lit(NEG_INF)).otherwise(F.lit(POS_INF)))
        .otherwise(F.lit(None).cast("double"))
    )


def is_finite(c) -> Column:
    """True for a number that is neither NaN nor an infinity; null stays null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def finite_or_null(c) -> Column:
    """NaN and infinities become null, so the gap-filling steps can repair them."""
    c = _col(c)
    return F.when(is_finite(c), c)


def nan_to_null(c) -> Column:
    """NaN becomes null; infinities are kept."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_ratio(numerator, denominator, epsilon: float = 1e-9) -> Column:
    """``numerator / (denominator + epsilon)`` with non-finite results as null.

    A zero denominator gives ``numerator * 1/epsilon``; 0/0 gives 0.  A division
    by exactly zero (denominator equal to ``-epsilon``) or an overflow gives null.
    """
    q = F.try_divide(_col(numerator), _col(denominator) + F.lit(epsilon))
    return finite_or_null(q)


def hour_of_day(ts) -> Column:
    """Hour 0-23 of a timestamp in UTC, whatever the session's time zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def epoch_to_timestamp(epoch_text) -> Column:
    """Epoch seconds (number or text, fractions allowed) to a timestamp.

    Fractions are kept to the microsecond; unparseable input gives null.
    """
    secs = _col(epoch_text).cast("string").try_cast("decimal(24,6)")
    micros = (secs * F.lit(1000000)).try_cast("bigint")
    return F.timestamp_micros(micros)
