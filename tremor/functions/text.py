"""Text formatting of means for readable result lines, exact to the last printed digit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANO = 1_000_000_000


def nano_units(c: Column) -> Column:
    """A coordinate in units of 1e-9 as an exact DECIMAL(38,0), ready to be summed without overflow."""
    return F.round(c * F.lit(NANO)).cast("decimal(38,0)")


def mean_six_decimals(sum_nano: Column, n: Column) -> Column:
    """The mean ``sum_nano * 1e-9 / n`` printed with exactly six decimals, rounded half away from zero.

    Floating-point means of 3-decimal coordinates often fall exactly on a half at the
    seventh decimal; the summation order then decides the last printed digit. Exact
    decimal arithmetic on the sum makes the text independent of that order. A negative
    mean keeps its minus sign even when it prints as zero.
    """
    denom = n.cast("decimal(38,0)") * F.lit(2_000).cast("decimal(38,0)")
    q = F.floor((F.abs(sum_nano) * F.lit(2).cast("decimal(38,0)") + n.cast("decimal(38,0)") * F.lit(1_000)
                 .cast("decimal(38,0)")) / denom).cast("decimal(38,0)")
    whole = F.floor(q / F.lit(1_000_000)).cast("decimal(38,0)")
    frac = (q - whole * F.lit(1_000_000)).cast("long")
    sign = F.when(sum_nano < 0, F.lit("-")).otherwise(F.lit(""))
    return F.format_string("%s%s.%06d", sign, whole.cast("string"), frac)


def shortest_number(number: Column) -> Column:
    """A DOUBLE as its shortest decimal: 20.0, 0.0005, 12345678.0; below 0.0001 or from 1e16 as 1e-05, 1.5e+16."""
    text = number.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0*\z", "$1")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0\z", "")
    power = F.substring_index(text, "E", -1).try_cast("int")
    sign = F.when(power < 0, F.lit("e-")).otherwise(F.lit("e+"))
    size = F.abs(number)
    return (F.when(~text.contains("E"), text)
             .when((size >= 1e-4) & (size < 1e16), plain)
             .otherwise(F.concat(digits, sign, F.format_string("%02d", F.abs(power)))))
