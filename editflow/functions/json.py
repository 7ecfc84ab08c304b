"""Strict, typed JSON decoding as built-in column expressions.

Change records arrive as JSON text. The rules the jobs need are stricter than a plain
``from_json``:

* the text must be exactly one JSON *object*, with white space around it allowed and
  nothing else after it;
* ``NaN``, ``Infinity`` and ``-Infinity`` are accepted as numbers, single quotes are not;
* a key that appears twice takes its last value;
* a field only counts when its JSON type is right: a boolean for ``bot``, an integer for
  ``timestamp``, a string for text fields. A wrongly typed field is NULL while the other
  fields survive.

``from_json`` alone ignores text after the first value and converts numbers to strings,
so the object is parsed into VARIANT-typed fields, whose stored JSON type can be tested,
inside a one-element array: ``[`` + text + ``]`` fails on trailing text, and a second,
rarely needed parse catches text that closes that array early. Everything stays in the
JVM; there is no Python UDF. ``from_json`` itself runs without generated code, so
:func:`with_parsed_object` keeps both parses in one generator step and the validation and
typing after it run in whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Jackson options: standard JSON plus non-numeric numbers; no single-quoted strings.
READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}

_NUMERIC_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def variant_fields_schema(fields: Iterable[str]) -> T.StructType:
    """A struct with one VARIANT field per requested top-level key."""
    return T.StructType([T.StructField(name, T.VariantType()) for name in fields])


def parse_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse ``text`` as exactly one JSON object, as a single column expression.

    Returns a struct of VARIANT fields named ``fields`` (NULL for an absent key), or NULL
    when ``text`` is NULL, malformed, not an object, or followed by other text. Inside a
    DataFrame pipeline prefer :func:`with_parsed_object`, which parses each row once.
    """
    return _accept(_wrapped(text, fields), _closes_early(text) | _foreign_number(text))


def _wrapped(text: Column, fields: Iterable[str]) -> Column:
    schema = T.ArrayType(variant_fields_schema(fields))
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, READ_OPTIONS)


def _closes_early(text: Column) -> Column:
    """True when a ``]`` in ``text`` closes the one-element array wrapper early.

    Wrapping the text as an object value rejects exactly that case; this second parse
    only runs for rows whose text contains ``]``.
    """
    as_value = F.from_json(
        F.concat(F.lit('{"v":'), text, F.lit("}")),
        "struct<_malformed string>",
        {**READ_OPTIONS, "columnNameOfCorruptRecord": "_malformed"},
    )
    return F.when(F.contains(text, F.lit("]")), as_value.getField("_malformed").isNotNull()).otherwise(
        F.lit(False)
    )


def _foreign_number(text: Column) -> Column:
    """True when ``text`` holds a number the parser takes but JSON decoders do not.

    Besides ``NaN``, ``Infinity`` and ``-Infinity`` the parser knows ``+Infinity`` and ``INF`` with any
    sign. String literals are taken out before looking, and only if such a token occurs. Hardly any text has
    one, and a search for plain text finds that out in a fraction of the time that parsing takes.
    """
    bare = F.regexp_replace(text, r'"(?:[^"\\]|\\.)*+"', '""')
    occurs = lambda where: F.contains(where, F.lit("+Infinity")) | F.contains(where, F.lit("INF"))
    return F.when(occurs(text), occurs(bare)).otherwise(F.lit(False))


def _accept(wrapped: Column, closes_early: Column) -> Column:
    first = F.try_element_at(wrapped, F.lit(1))
    return F.when((F.size(wrapped) == 1) & first.isNotNull() & ~closes_early, first)


def with_parsed_object(
    frame: DataFrame, text: Column, fields: Iterable[str], keep: Iterable[str], name: str = "change"
) -> DataFrame:
    """Select ``keep`` plus ``name``: ``text`` parsed as one JSON object, parsed once per row.

    Both parses sit behind a generator boundary, so later filters cannot copy them and
    every step after the parse runs in whole-stage generated code (``from_json`` itself
    is evaluated without code generation). ``text`` has a boundary of its own: the checks use it several times,
    and it would be worked out anew for each. See :func:`parse_object` for the rules.
    """
    keep = list(keep)
    frame, text = project_once(frame, keep, text.alias("_text")), F.col("_text")
    parsed = F.struct(
        _wrapped(text, fields).alias("_wrapped"), (_closes_early(text) | _foreign_number(text)).alias("_early")
    )
    staged = project_once(frame, keep, parsed.alias("_p"))
    return staged.select(*keep, _accept(F.col("_p._wrapped"), F.col("_p._early")).alias(name))


def project_once(frame: DataFrame, keep: Iterable[str], column: Column) -> DataFrame:
    """Select ``keep`` plus one expensive ``column`` (such as a parse) evaluated once per row.

    Catalyst pushes later filters below a projection by copying the projected expression
    into the filter condition, so a filter on parsed fields would parse every row twice.
    A one-element generator is a boundary such filters do not cross.
    """
    return frame.select(*keep, F.inline(F.array(F.struct(column))))


def json_type(value: Column) -> Column:
    """Type name of a VARIANT value: STRING, BOOLEAN, BIGINT, DOUBLE, DECIMAL(p,s), ..."""
    return F.schema_of_variant(value)


def json_string(value: Column) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def json_boolean(value: Column) -> Column:
    """The value when it is a JSON boolean, else NULL."""
    return F.when(json_type(value) == "BOOLEAN", F.variant_get(value, "$", "boolean"))


def json_integer(value: Column) -> Column:
    """The value when it is a JSON integer that fits a 64-bit long, else NULL."""
    return F.when(json_type(value) == "BIGINT", F.variant_get(value, "$", "bigint"))


def json_is_numeric_zero(value: Column) -> Column:
    """True when the value equals 0 numerically: ``0``, ``0.0`` or ``false``.

    Strings (``"0"``), NULL and missing values are not zero. Never NULL.
    """
    kind = json_type(value)
    numeric = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    return (
        F.when(numeric, F.coalesce(F.try_variant_get(value, "$", "double") == 0, F.lit(False)))
        .when(kind == "BOOLEAN", ~F.variant_get(value, "$", "boolean"))
        .otherwise(F.lit(False))
    )


def top_level_keys(text: Column) -> Column:
    """Sorted distinct top-level keys of a JSON object text (NULL if it is not one)."""
    keys = F.map_keys(F.from_json(text, "map<string,string>", READ_OPTIONS))
    return F.array_sort(F.array_distinct(keys))


def utf8_text(value: Column) -> Column:
    """Decode binary as UTF-8; NULL for NULL input or invalid byte sequences."""
    return F.try_validate_utf8(value.cast("string"))
