"""Lenient, typed reads from parsed JSON documents (Spark variants).

Documents are parsed once with ``try_parse_json`` and read with
``try_variant_get``. A variant keeps two distinctions a fixed ``from_json``
struct loses: a member that is absent (SQL NULL) versus one that is JSON
``null`` (a variant null), and an integer (``7``) versus a fraction
(``7.5``) or a numeric string (``"7"``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names that mean the JSON text was an integer literal.
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

_END = "~end~"
_SPACE = " \t\n\r"  # JSON white space


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def parse(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not one JSON value.

    The parser ignores what follows the first value. Inside an array, before a
    marker, such text makes the marker unreachable or adds elements.
    """
    def only_value(framed: Column) -> Column:
        whole = ((F.try_variant_get(framed, "$[1]", "string") == _END)
                 & F.try_variant_get(framed, "$[2]", "variant").isNull())
        return F.when(whole, F.try_variant_get(framed, "$[0]", "variant"))

    return bind(F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))), only_value)


def is_object_text(text: Column) -> Column:
    """True when the (parseable) text's top-level value is an object."""
    return F.ltrim(text, F.lit(_SPACE)).startswith("{")


def member(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant: SQL NULL when the member is absent,
    a variant null when it is JSON ``null``."""
    return F.try_variant_get(v, path, "variant")


def member_exists(v: Column, path: str) -> Column:
    """True when the member is present, even as JSON ``null``."""
    return member(v, path).isNotNull()


def member_text(v: Column, path: str) -> Column:
    """The member as text as it stands: a string unchanged, any other value
    as its JSON text; NULL when absent or JSON ``null``."""
    return F.try_variant_get(v, path, "string")


def member_array(v: Column, path: str) -> Column:
    """The member as ``array<variant>``; NULL unless it is a JSON array."""
    return F.try_variant_get(v, path, "array<variant>")


def lenient_integer(v: Column, path: str, sql_type: str = "int") -> Column:
    """An integer read leniently: a JSON integer, or a string made only of
    decimal digits; anything else (fractions, signs in text, other types,
    out-of-range values) is NULL."""
    x = member(v, path)
    kind = F.schema_of_variant(x)
    text = F.try_variant_get(x, "$", "string")
    return (F.when(kind.isin(INTEGER_TYPES), F.try_variant_get(x, "$", sql_type))
             .when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast(sql_type)))


def json_true(v: Column, path: str) -> Column:
    """True when the member is JSON ``true`` or the text ``'true'``; never NULL."""
    return F.coalesce(member_text(v, path) == F.lit("true"), F.lit(False))


def full_date(text: Column) -> Column:
    """A date from ``yyyy-mm-dd`` text; NULL for partial or invalid dates."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
