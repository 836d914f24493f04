"""Parsing JSON message payloads without losing malformed ones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

# Text that Spark may have produced from a non-string JSON value: a number,
# a boolean, or an object or array.
_JSON_LITERAL_TEXT = r"^(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|[{\[].*)$"

# Variant type names that count as JSON numbers.
_NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE|VOID)"

# A NaN or infinite number without quotes, behind what comes before a field's value.
_BARE_NAN = r'("\s*:\s*)[+-]?(?:NaN|INF|Infinity)(?=\s*[,}])'


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (not an array, scalar or null).

    Spark reads the first object and ignores what follows it.  As the only element
    of an array, an object with a second one or other text behind it shows.  String
    maps accept any field values, bare ``NaN`` included.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    return ((F.size(listed) == 1) & F.element_at(listed, 1).isNotNull()
            & text.rlike(r"\}\s*$"))


def parse_payload(text: Column, schema: StructType) -> Column:
    """Typed fields of a JSON object, read by exact, case-sensitive name.

    A field that is absent, null or of another JSON type (a number written as
    a string) becomes null and the other fields are kept; extra fields are
    ignored; bare ``NaN`` is read as NaN.
    """
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})


def strict_fields(text: Column, parsed: Column, schema: StructType) -> Column:
    """The fields of ``parsed`` (``parse_payload`` of ``text``), type-checked.

    Spark's JSON reader turns a number, boolean or object into text for a
    string field, and the quoted strings "NaN"/"Infinity" into doubles.  Only
    values that could come from such a conversion (text that looks like a
    JSON literal, a NaN or infinite double) are re-checked, by parsing the
    payload as a variant; where that strict parse works and the field's JSON
    type does not fit its column, the field is null.  Bare NaN tokens, which
    the strict parse refuses, are read as null there and kept.  Pass ``parsed``
    as a column reference so the payload is not parsed again.
    """
    checks = []
    for f in schema.fields:
        value = parsed.getField(f.name)
        if isinstance(f.dataType, StringType):
            suspicious = value.rlike(_JSON_LITERAL_TEXT)
        elif isinstance(f.dataType, DoubleType):
            suspicious = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        else:
            suspicious = F.lit(False)
        checks.append((f, value, F.coalesce(suspicious, F.lit(False))))
    any_suspicious = F.lit(False)
    for _, _, suspicious in checks:
        any_suspicious = any_suspicious | suspicious
    # Only the rare suspicious rows are parsed strictly; every other row
    # keeps the parsed struct as it is.
    variant = F.try_parse_json(F.regexp_replace(text, _BARE_NAN, "$1null"))
    fields = []
    for f, value, suspicious in checks:
        kind = F.schema_of_variant(
            F.try_variant_get(variant, "$['" + f.name + "']", "variant"))
        if isinstance(f.dataType, StringType):
            fits = kind == F.lit("STRING")
        elif isinstance(f.dataType, DoubleType):
            fits = kind.rlike(_NUMBER_KINDS)
        else:
            fits = F.lit(True)
        checked = F.when(variant.isNull() | F.coalesce(fits, F.lit(False)), value)
        fields.append(F.when(suspicious, checked).otherwise(value).alias(f.name))
    return F.when(any_suspicious, F.struct(*fields)).otherwise(parsed)


def is_iso_date_text(text: Column) -> Column:
    """True for a real calendar date written exactly ``yyyy-MM-dd``."""
    return (text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
            & F.try_to_date(text, "yyyy-MM-dd").isNotNull())


def iso_date(text: Column) -> Column:
    """``text`` as a date when it is a real ``yyyy-MM-dd`` date, else null."""
    return F.when(is_iso_date_text(text), F.try_to_date(text, "yyyy-MM-dd"))
