"""JSON access as built-in column expressions over Spark's VARIANT type.

Feed lines are parsed once by ``parse_lines``; every field is then a
``variant_get`` on the parsed value, so the work stays inside whole-stage
codegen with no Python per row.  The helpers keep the feed's strict typing:
a text field is only a JSON string, never a number rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _path(path: str) -> str:
    """Turn ``a.b.c`` into a variant path ``$['a']['b']['c']``."""
    if not path:
        return "$"
    return "$" + "".join(f"['{part}']" for part in path.split("."))


# Spark's parser stops after the first value and ignores any text behind it.
# Read as the first of two array elements, a value that ends early or goes on
# leaves the second one missing or out of place.
_MARK = "end of the JSON text"


def once(value: Column) -> Column:
    """``value``, computed once for each row, where it is written.

    The optimizer copies a derived column into every filter above it, which
    then parses each line again and may do so before an earlier filter has
    dropped the lines that can't be parsed.  It leaves a column alone that
    depends on the partition, as this one does in form only.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def _paired(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_MARK}"]')))


def _alone(pair: Column) -> Column:
    """True if the text held exactly one JSON value, else NULL."""
    ends = (F.try_variant_get(pair, "$[1]", "string") == _MARK) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(ends, F.lit(True))


def parse_lines(lines: DataFrame, key: str | None = None, *, strict: bool = False) -> DataFrame:
    """``lines`` with ``parsed``, true where ``value`` is exactly one JSON value and NULL elsewhere, and ``record``.

    ``record`` is the value under the top-level ``key`` (the record
    envelope), or the whole value without ``key``; NULL where there is none.
    With ``strict``, text that is not JSON, or goes on after the value, fails
    the job.  Apply it after the filter on the raw text.
    """
    pair = F.col("_pair")
    alone = _alone(pair)
    if strict:
        message = F.format_string("not valid JSON: %s", F.substring("value", 1, 200))
        alone = F.when(F.col("value").isNotNull(), F.coalesce(alone, F.raise_error(message)))
    path = f"$[0]['{key}']" if key else "$[0]"
    marked = lines.withColumn("_pair", once(_paired(F.col("value")))).withColumn("parsed", once(alone))
    record = F.when(F.col("parsed"), F.try_variant_get(pair, path, "variant"))
    return marked.withColumn("record", once(record)).drop("_pair")


def at(v: Column, path: str) -> Column:
    """The JSON value at ``path`` as a variant, NULL when the path is absent."""
    return F.try_variant_get(v, _path(path), "variant")


def json_type(v: Column) -> Column:
    """Type name of a variant: STRING, BIGINT, OBJECT<...>, ARRAY<...>, VOID ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object.

    Cast to an empty struct, which looks at the value's type only;
    ``schema_of_variant`` would walk and merge the schema of the whole
    object, calling points included.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def optional_string(v: Column, path: str) -> Column:
    """The JSON string at ``path``; missing, null or non-string gives NULL.

    Read as bytes, which only a string can be; read as text, a number would pass too.
    """
    return F.try_variant_get(v, _path(path), "binary").cast("string")


def object_array(v: Column, path: str, *keys: str) -> Column:
    """The array of objects at ``path``, each as a struct of the JSON strings under ``keys``.

    Missing, null, not an array, or holding any non-object element gives an
    empty array.  Each string is read as by :func:`optional_string`.
    """
    as_bytes, as_text = (f"array<struct<{','.join(f'`{k}`:{kind}' for k in keys)}>>" for kind in ("binary", "string"))
    found = F.array(F.try_variant_get(v, _path(path), as_bytes))
    return F.flatten(F.filter(found, lambda points: F.forall(points, lambda e: e.isNotNull()))).cast(as_text)


def integer(v: Column, path: str) -> Column:
    """The JSON integer at ``path`` as bigint; anything else gives NULL."""
    field = at(v, path)
    return F.when(json_type(field) == F.lit("BIGINT"), field.cast("bigint"))


def is_true(v: Column, path: str) -> Column:
    field = at(v, path)
    return F.coalesce(
        (json_type(field) == F.lit("BOOLEAN")) & field.cast("boolean"), F.lit(False)
    )


def compact(v: Column) -> Column:
    """Compact JSON text of a variant (keys sorted, no insignificant blanks)."""
    return F.to_json(v)


# A JSON object's first key as written in the raw text: the opening brace,
# optional JSON white space, then a quoted string that may hold escapes.
FIRST_KEY_PATTERN = r'^[ \t\r\n]*\{[ \t\r\n]*"((?:[^"\\]|\\.)*)"'


def first_key(raw: Column) -> Column:
    """The first top-level key of a raw JSON object text, '' for ``{}``."""
    return F.regexp_extract(raw, FIRST_KEY_PATTERN, 1)
