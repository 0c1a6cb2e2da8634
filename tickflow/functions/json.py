"""Strict JSON decoding on Spark's VARIANT type.

Messages are parsed once with ``try_parse_json``; fields are then read by
exact (case-sensitive) key with their JSON type checked, so that ``"E"`` and
``"e"`` stay distinct and a number is never mistaken for a string or the
other way round. Everything stays inside the JVM.

:func:`decode_fields` is the entry point: it parses each message once,
reads each field's JSON type once, and exposes the typed fields through a
one-row ``inline`` generator. Catalyst does not push filters on generated
columns below the generator, so later predicates on decoded fields never
re-run the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric text accepted for price and quantity: optional sign, digits with an
# optional fraction, an optional exponent, blanks around.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# schema_of_variant names of JSON numbers: integers are BIGINT (or a smaller
# integer type), numbers with a fraction DECIMAL(p,s), with an exponent DOUBLE.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(.*)$"

STRING = "string"
LONG = "long"
DOUBLE = "double"
BOOLEAN = "boolean"
LENIENT_NUMBER = "lenient_number"


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8 text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(binary.cast("string"))


# Follows each message in the array it is parsed in; text after the object displaces it.
_END = "end of message"


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON object, else null.

    The parser stops after the first complete value and ignores what follows,
    so the message is parsed as the first element of an array whose second one
    must be found in its place.
    """
    pair = F.when(text.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == _END, F.variant_get(pair, "$[0]", "variant"))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field_type(obj: Column, key: str) -> Column:
    """JSON type of ``obj[key]``: null when absent, 'VOID' for JSON null,
    otherwise the VARIANT type name (STRING, BIGINT, DECIMAL(..), DOUBLE,
    BOOLEAN, OBJECT<..>, ARRAY<..>)."""
    return F.schema_of_variant(F.variant_get(obj, _path(key), "variant"))


def _typed(obj: Column, key: str, kind: str, type_name: Column) -> list[Column]:
    if kind == STRING:
        return [F.when(type_name == "STRING", F.try_variant_get(obj, _path(key), "string"))]
    if kind == LONG:
        return [F.when(type_name.isin(*_INTEGER_TYPES), F.try_variant_get(obj, _path(key), "bigint"))]
    if kind == DOUBLE:
        return [F.when(type_name.rlike(_NUMBER_TYPE), F.try_variant_get(obj, _path(key), "double"))]
    if kind == BOOLEAN:
        return [F.when(type_name == "BOOLEAN", F.try_variant_get(obj, _path(key), "boolean"))]
    if kind == LENIENT_NUMBER:
        # a JSON number, or numeric text; ok is false for anything else present and not null
        is_number = type_name.rlike(_NUMBER_TYPE)
        text = F.when(type_name == "STRING", F.try_variant_get(obj, _path(key), "string"))
        numeric_text = text.rlike(NUMERIC_TEXT)
        value = F.when(is_number, F.try_variant_get(obj, _path(key), "double")).when(
            numeric_text, F.trim(text).try_cast("double")
        )
        ok = F.coalesce(type_name.isin("VOID") | is_number | numeric_text, type_name.isNull())
        return [value, ok]
    raise ValueError(f"unknown field kind {kind}")


def keep_last_of_repeated_keys(df: DataFrame) -> None:
    """Let the session read objects that repeat a key, the last value counting, instead of rejecting them."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_fields(df: DataFrame, obj: str, fields: list[tuple[str, str, str]], keep: list[str]) -> DataFrame:
    """Decode JSON fields of the VARIANT column ``obj``.

    ``fields`` lists ``(output name, JSON key, kind)``; a ``lenient_number``
    field also yields ``<name>_ok``. The result has ``keep`` columns,
    ``is_object`` and the decoded fields.
    """
    typed = df.select(
        *keep,
        F.col(obj).alias("_obj"),
        *[field_type(F.col(obj), key).alias(f"_t{i}") for i, (_, key, _) in enumerate(fields)],
    )
    parts = [F.col("_obj").isNotNull().alias("is_object")]
    for i, (name, key, kind) in enumerate(fields):
        cols = _typed(F.col("_obj"), key, kind, F.col(f"_t{i}"))
        parts.append(cols[0].alias(name))
        if kind == LENIENT_NUMBER:
            parts.append(cols[1].alias(f"{name}_ok"))
    decoded = F.inline(F.array(F.struct(*parts)))
    return typed.select(*keep, decoded)
