"""Column expressions for schemaless JSON payloads.

Raw records arrive as JSON text.  Each is parsed once into a
``map<string, variant>`` (null when the text is not a JSON object), and every
field is read from that map with an explicit type test, so a number never
passes for a string id and malformed text never raises mid-job.

A payload's canonical text is ``to_json`` of the map: variant objects keep
their keys sorted, so two payloads that are equal as parsed JSON (whatever the
key order or spacing) have the same text, while string case and white space
still count.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"
INTEGER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT)$"
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_object(text: Column | str) -> Column:
    """The JSON object in ``text`` as a map of its top-level fields, else null."""
    return F.try_variant_get(F.try_parse_json(_col(text)), "$", "map<string,variant>")


def with_object(df, text: str, name: str = "obj"):
    """``df`` plus column ``name``: the JSON object parsed from column ``text`` (null if not an object).

    The parse sits in a one-row generator, so it runs once per row: Catalyst
    would otherwise copy the parse into every filter and field that reads the
    column, and pushed-down filters would parse the text a second time.
    """
    return with_values(df, **{name: parse_object(text)})


def with_values(df, **values: Column):
    """``df`` plus the named columns, each computed once per row however many columns and filters read it."""
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def field(obj: Column, key: str) -> Column:
    """A top-level field of a parsed object as a variant (null when missing)."""
    return F.try_element_at(obj, F.lit(key))


def kind(value: Column) -> Column:
    """The variant's type name, e.g. ``STRING``, ``BIGINT``, ``OBJECT<...>``."""
    return F.schema_of_variant(value)


def as_string(value: Column) -> Column:
    """The variant if it holds a JSON string, else null."""
    return F.when(kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def as_text(value: Column) -> Column:
    """A scalar variant as text, the way SQL's ``->>`` reads it; null for JSON null."""
    return F.when(kind(value).rlike(r"^(STRING|BOOLEAN|TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"),
                  F.try_variant_get(value, "$", "string"))


def path_string(value: Column, path: str) -> Column:
    """The string at a JSON path inside a variant, else null."""
    inner = F.try_variant_get(value, path, "variant")
    return as_string(inner)


def oid(value: Column, path: str = '$["$oid"]') -> Column:
    """An Extended-JSON object id: the string under ``$oid``."""
    return path_string(value, path)


def integer(value: Column, type_name: str = "int") -> Column:
    """An integer from a JSON integer or integer text; "4.5" and 4.5 give null."""
    text = as_text(value)
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(type_name))


def money(value: Column, scale_type: str = "decimal(14,2)") -> Column:
    """A JSON number or numeric text rounded half away from zero to cents.

    Null when the value is missing, not numeric, or too large for the target.
    """
    text = F.when(kind(value).rlike(NUMERIC_KINDS) | (kind(value) == "STRING"),
                  F.try_variant_get(value, "$", "string"))
    exact = F.trim(text).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast(scale_type)


def number(value: Column, type_name: str = "decimal(24,6)") -> Column:
    """A JSON number or numeric text as an unrounded decimal, else null."""
    text = F.when(kind(value).rlike(NUMERIC_KINDS) | (kind(value) == "STRING"),
                  F.try_variant_get(value, "$", "string"))
    return F.trim(text).try_cast(type_name)


def ext_date(value: Column) -> Column:
    """An Extended-JSON date ``{"$date": ...}`` as a zone-less UTC timestamp.

    The date is either ISO text (read as UTC wall time) or epoch milliseconds.
    Anything else gives null.
    """
    inner = F.try_variant_get(value, '$["$date"]', "variant")
    return date_value(inner)


def date_value(inner: Column) -> Column:
    """ISO text or an epoch-millisecond number (as a variant) to a timestamp."""
    k = kind(inner)
    text = F.try_variant_get(inner, "$", "string")
    millis = F.try_variant_get(inner, "$", "decimal(38,3)")
    return (F.when(k == "STRING", text.try_cast("timestamp_ntz"))
            .when(k.rlike(NUMERIC_KINDS),
                  F.timestamp_add("MILLISECOND", F.floor(millis).try_cast("bigint"),
                                  F.lit(EPOCH.isoformat(sep=" ")).cast("timestamp_ntz"))))


def timestamp_text(value: Column) -> Column:
    """A JSON string holding a timestamp such as ``2022-08-13 10:20:34.230895``."""
    return as_string(value).try_cast("timestamp_ntz")


def without_keys(obj: Column, keys: Iterable[str]) -> Column:
    """The object minus the given top-level keys."""
    dropped = list(keys)
    return F.map_filter(obj, lambda k, v: ~k.isin(dropped))


def canonical(obj: Column) -> Column:
    """Canonical JSON text of a parsed object (sorted keys, compact spacing)."""
    return F.to_json(obj)


def payload(obj: Column, keys: Iterable[str]) -> Column:
    """Canonical JSON text of the object minus its envelope keys."""
    return canonical(without_keys(obj, keys))


def unknown_keys(obj: Column, known: Iterable[str]) -> Column:
    """Top-level keys of the object that are not in ``known``."""
    names = list(known)
    return F.filter(F.map_keys(obj), lambda k: ~k.isin(names))


# A single-key wrapper object as it appears in canonical (compact) JSON text.
OID_WRAPPER = r'\{"\$oid":("(?:[^"\\]|\\.)*")\}'
DATE_WRAPPER = r'\{"\$date":(?:-?[0-9][0-9.eE+-]*|"(?:[^"\\]|\\.)*")\}'


def plain_json(text: Column) -> Column:
    """Canonical JSON with Extended-JSON wrappers replaced by plain strings.

    ``{"$oid": x}`` becomes ``x``; ``{"$date": d}`` becomes the time as text
    ``yyyy-MM-dd HH:mm:ss.SSS``.  Works on compact canonical text, where a
    wrapper is exactly one of the two patterns above; escaped quotes inside
    strings never match.
    """
    ids_done = F.regexp_replace(text, OID_WRAPPER, "$1")
    wrappers = F.array_distinct(F.regexp_extract_all(ids_done, F.lit(DATE_WRAPPER), 0))

    def swap(acc: Column, wrapper: Column) -> Column:
        ts = ext_date(F.parse_json(wrapper))
        rendered = F.concat(F.lit('"'), F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSS"), F.lit('"'))
        return F.replace(acc, wrapper, F.coalesce(rendered, F.lit("null")))

    return F.aggregate(wrappers, ids_done, swap)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
