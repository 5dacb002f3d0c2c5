"""Typed reads of JSON values held as ``VARIANT``.

A present value must be readable as its column's type or the row is
rejected; an absent key or a JSON null takes the column default.  Numbers
may be JSON numbers or numeric strings; booleans may be ``true``/``false``
or those words as strings in any case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

_NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def once(df: DataFrame, keep: Sequence[str], *columns: Column) -> DataFrame:
    """The columns named in ``keep`` and the new ``columns``, each evaluated one time per row.

    After a plain select the optimizer copies costly expressions into every
    later filter and column that uses them.  It does not move them across a
    generator, so the row is built as the single element of an array.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def parse_single(df: DataFrame, keep: Sequence[str], text: str) -> DataFrame:
    """The columns in ``keep``, and ``json``: the JSON value of ``text``, null if malformed or if more follows it.

    The parser stops after the first value, so the text is parsed as the first
    of two array elements; the second, the text's length, must come right after it.
    """
    size = F.length(text)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), size.cast("string"), F.lit("]")))
    parsed = once(df, keep, size.alias("__size"), pair.alias("__pair"))
    alone = ((F.try_variant_get("__pair", "$[1]", "int") == F.col("__size"))
             & F.try_variant_get("__pair", "$[2]", "variant").isNull())
    return once(parsed, keep, F.when(alone, F.try_variant_get("__pair", "$[0]", "variant")).alias("json"))


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object as a variant; SQL null when absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'VOID' for JSON null ...)."""
    return F.schema_of_variant(value)


def is_given(k: Column) -> Column:
    """True when the member is present and not JSON null, from its type name ``k``."""
    return k.isNotNull() & (k != "VOID")


# Each reader takes the member's variant and its type name (``kind``), computed
# once per row by the caller, and returns (value, unreadable).

def read_string(value: Column, k: Column, strict: bool = False) -> tuple[Column, Column]:
    """A scalar reads as its text; objects and arrays are unreadable (with ``strict``, all but strings)."""
    ok = (k == "STRING") if strict else ~(k.startswith("OBJECT") | k.startswith("ARRAY"))
    text = F.when(ok, F.try_variant_get(value, "$", "string"))
    return text, is_given(k) & ~ok


def decimal_number(text: Column) -> Column:
    """The number that a text writes in decimal digits; null for any other text."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def read_double(value: Column, k: Column) -> tuple[Column, Column]:
    """A finite JSON number, or a string that writes one in decimal digits."""
    text = F.try_variant_get(value, "$", "string")
    number = (F.when(k.rlike(_NUMERIC_KIND), F.try_variant_get(value, "$", "double"))
               .when(k == "STRING", decimal_number(text)))
    number = F.when(F.abs(number) < float("inf"), number)
    return number, is_given(k) & number.isNull()


def read_whole(value: Column, k: Column) -> tuple[Column, Column]:
    """A whole number within the int range, as number or string."""
    number, _ = read_double(value, k)
    whole = F.when((number == F.floor(number)) & (F.abs(number) <= 2147483647), number.cast("int"))
    return whole, is_given(k) & whole.isNull()


def read_boolean(value: Column, k: Column) -> tuple[Column, Column]:
    """true/false or the strings 'true'/'false' in any case."""
    word = F.lower(F.try_variant_get(value, "$", "string"))
    flag = (F.when(k == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
             .when((k == "STRING") & word.isin("true", "false"), word == "true"))
    return flag, is_given(k) & flag.isNull()
