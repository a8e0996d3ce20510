"""Strict and lenient number parsers for raw text columns.

Lenient parses read text as ``decimal(28,10)``: it accepts ``12.0`` and ``1e3`` and
rejects spellings such as ``12d`` or ``nan`` that a cast to double would let
through. The value is scaled and cast to its target type last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.functions.text import strip

WIDE = "decimal(28,10)"
MONEY = "decimal(18,2)"


def strict(c: Column, type_name: str, what: str) -> Column:
    """Cast text to ``type_name``; NULL stays NULL and unparsable text fails the job."""
    parsed = c.try_cast(type_name)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparsable {what}: "), c))).otherwise(parsed)


def lenient_decimal(c: Column) -> Column:
    """Text to a wide decimal, junk to NULL."""
    return c.try_cast(WIDE)


def lenient_int(c: Column) -> Column:
    """Lenient integer, fractions rounded half away from zero (``1975.0`` -> 1975)."""
    return F.round(lenient_decimal(c), 0).try_cast("int")


def truncated_int(c: Column) -> Column:
    """Lenient integer, fractions truncated toward zero (``2.9`` -> 2)."""
    return lenient_decimal(c).try_cast("bigint").try_cast("int")


def non_negative_count(c: Column) -> Column:
    """NULL, junk or negative -> 0; fractions truncated."""
    return F.greatest(lenient_decimal(c), F.lit(0).cast(WIDE)).try_cast("bigint").cast("int")


def to_money(x: Column) -> Column:
    """Round a number to cents, halves away from zero."""
    return F.round(x, 2).try_cast(MONEY)


def _suffix_scaled(s: Column) -> Column:
    """Number with an optional k/K (x1,000) or m/M (x1,000,000) suffix; junk NULL."""
    last = F.lower(F.substring(s, -1, 1))
    mult = (F.when(last == "k", F.lit(1000)).when(last == "m", F.lit(1000000))
            .otherwise(F.lit(1)).cast("decimal(7,0)"))
    body = F.when(last.isin("k", "m"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)
    return lenient_decimal(body) * mult


def _money_text(c: Column) -> Column:
    return F.translate(strip(c), "$,", "")


def parse_money(c: Column) -> Column:
    """Income and debt text: strip, drop ``$`` and ``,``, k/m suffix, sign kept.

    NULL and junk give 0: ``$59,696`` -> 59696, ``45.5K`` -> 45500, ``-$10`` -> -10.
    """
    s = _money_text(c)
    return F.coalesce(to_money(_suffix_scaled(s)), F.lit(0).cast(MONEY))


CREDIT_LIMIT_SENTINELS = ["n/a", "error_value", "limit_unknown", "9999999", ""]


def parse_credit_limit(c: Column) -> Column:
    """Credit limit text, rules applied in order.

    NULL -> 0; after stripping and removing ``$`` and ``,`` the sentinels
    ``n/a``, ``error_value``, ``limit_unknown``, ``9999999`` and ``''`` (any case)
    -> NULL; ``ten thousand`` -> 10000; a k/m suffix scales and keeps the sign;
    a plain number gives its absolute value; junk -> NULL.
    """
    s = _money_text(c)
    low = F.lower(s)
    last = F.lower(F.substring(s, -1, 1))
    return (
        F.when(c.isNull(), F.lit(0).cast(MONEY))
        .when(low.isin(*CREDIT_LIMIT_SENTINELS), F.lit(None).cast(MONEY))
        .when(low == "ten thousand", F.lit(10000).cast(MONEY))
        .when(last.isin("k", "m"), to_money(_suffix_scaled(s)))
        .otherwise(to_money(F.abs(lenient_decimal(s))))
    )


def parse_amount(c: Column) -> Column:
    """Transaction amount: remove every ``$`` and ``,``; strict decimal(18,2), sign kept,
    halves rounded away from zero (``1.005`` -> 1.01)."""
    return strict(F.translate(c, "$,", ""), MONEY, "amount")


def _truncate(v: Column) -> Column:
    """Drop the fraction of a decimal, toward zero."""
    return F.when(v < 0, F.ceil(v)).otherwise(F.floor(v))


def integer_text(c: Column) -> Column:
    """Float-formatted integer text -> its exact digits (``4000000000000002.0`` ->
    ``4000000000000002``); ``''`` or NULL -> NULL; junk fails the job."""
    v = strict(F.nullif(c, F.lit("")), "decimal(38,6)", "integer text")
    return _truncate(v).cast("string")


def pad_code(c: Column, width: int = 3) -> Column:
    """Integer text zero-padded to at least ``width`` digits (``7`` -> ``007``; ``56.0`` ->
    ``056``; ``1234`` unchanged); ``''`` or NULL -> NULL; junk fails the job."""
    v = strict(F.nullif(c, F.lit("")), "decimal(38,6)", "code")
    d = _truncate(v).cast("string")
    return F.when(F.length(d) < width, F.lpad(d, width, "0")).otherwise(d)


def yes_no(c: Column) -> Column:
    """Stripped, upper-cased ``YES`` -> true, ``NO`` -> false, anything else NULL."""
    u = F.upper(strip(c))
    return F.when(u == "YES", F.lit(True)).when(u == "NO", F.lit(False)).otherwise(
        F.lit(None).cast("boolean"))


def null_outside(c: Column, low: int, high: int) -> Column:
    """NULL when outside [low, high]; both bounds are valid."""
    return F.when(c.between(low, high), c)
