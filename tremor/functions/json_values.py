"""Reading JSON text into Spark values without inferring a schema.

Text is parsed once into a VARIANT (``try_parse_json``); fields are then read by
path. A VARIANT keeps the JSON kind of each value, which lets the validators
tell a number from a number written as text, and an absent key (SQL NULL) from
a JSON ``null`` (a VARIANT null).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
# Text accepted as a decimal number, e.g. "-148.644", "12", "+.5".
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A JSON object starts with "{" after optional JSON white space.
OBJECT_START = r"^[ \t\r\n]*\{"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is a JSON object, else NULL (bad syntax, arrays, scalars).

    The parser ignores what follows the first value. The text is therefore parsed as the
    first element of an array with a hash of the text behind it: any more text, also text
    that closes the array early, keeps the hash from being the second element.
    """
    mark = F.xxhash64(text)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # Bound to a lambda's argument, the array is parsed once for both of its elements.
    first = F.transform(F.array(F.try_variant_get(array, "$", "array<variant>")),
                        lambda a: F.when(F.try_variant_get(F.get(a, 1), "$", "bigint") == mark, F.get(a, 0)))
    return F.when(text.rlike(OBJECT_START), F.get(first, 0))


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the costly ``value`` as column ``name``, computed once a row also where later steps filter by it.

    A filter on a plain column moves below it and takes a copy of its expression along for each use, so that a text
    would be parsed dozens of times. No filter moves below ``explode``.
    """
    return df.withColumn("_value", value).select("*", F.explode(F.array("_value")).alias(name)).drop("_value")


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path``: SQL NULL when absent, a VARIANT null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def kind(value: Column) -> Column:
    """JSON kind of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, ARRAY<...>, OBJECT<...>."""
    return F.schema_of_variant(value)


def is_present(v: Column, path: str) -> Column:
    return field(v, path).isNotNull()


def text_of(v: Column, path: str) -> Column:
    """The value at ``path`` as text; JSON strings come back unchanged."""
    return F.try_variant_get(v, path, "string")


def number_of_value(value: Column) -> Column:
    """A JSON number, or text holding a decimal number, as DOUBLE; anything else NULL."""
    k = kind(value)
    as_text = F.try_variant_get(value, "$", "string")
    return (F.when(k.rlike(NUMERIC_KIND), F.try_variant_get(value, "$", "double"))
             .when((k == F.lit("STRING")) & as_text.rlike(DECIMAL_TEXT), as_text.try_cast("double")))


def number_of(v: Column, path: str) -> Column:
    return number_of_value(field(v, path))


def numbers_of(v: Column, path: str) -> Column:
    """ARRAY<DOUBLE> when the value at ``path`` is an array (elements read as numbers), else NULL."""
    arr = F.try_variant_get(v, path, "array<variant>")
    return F.transform(arr, number_of_value)


# Validation of the JSON kind a notification field must hold; JSON null always passes.
def holds_text(value: Column) -> Column:
    k = kind(value)
    return k.isin("STRING", "VOID")


def holds_number(value: Column) -> Column:
    k = kind(value)
    return (k == F.lit("VOID")) | k.rlike(NUMERIC_KIND)


def holds_numbers(value: Column) -> Column:
    k = kind(value)
    arr = F.try_variant_get(value, "$", "array<variant>")
    all_numbers = F.forall(arr, lambda e: kind(e).rlike(NUMERIC_KIND))
    return (k == F.lit("VOID")) | (k.startswith("ARRAY") & all_numbers)
