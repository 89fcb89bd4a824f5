"""Codecs between topic records and quote rows.

A record's value is one page of quotes as a JSON array.  The producer wraps
most values as a Python bytes literal (``b'[...]'``) whose backslashes and
single quotes are escaped once more.  Decoding reads the bytes as UTF-8,
removes that wrapper, undoes the extra escapes and parses the JSON with a
fixed schema.  Every step is a built-in expression, so decoding runs inside
whole-stage code generation on batches and streams alike.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotesmith.schemas import MEASURES, QUOTE_FIELDS, SNAPSHOT

# Strict JSON apart from NaN and Infinity, which the producer writes unquoted.
JSON_OPTIONS = {"allowSingleQuotes": "false"}

# JSON white space: space, tab, line feed and carriage return.
JSON_SPACE = " \t\n\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(value) -> Column:
    """Message bytes read as UTF-8 text; null for a null value or invalid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_wrapped(text) -> Column:
    """True when the text is a bytes literal: starts with ``b'`` and ends with ``'``."""
    t = _col(text)
    return t.startswith("b'") & t.endswith("'") & (F.length(t) >= 3)


def unwrap_payload(text, unescape: bool = True) -> Column:
    """Remove the bytes-literal wrapper; plain text passes unchanged.

    With ``unescape`` the escapes the wrapper added are undone in one
    left-to-right pass: each ``\\\\`` becomes ``\\`` and each ``\\'`` becomes ``'``.
    """
    t = _col(text)
    body = t.substr(F.lit(3), F.length(t) - F.lit(3))
    if unescape:
        body = F.regexp_replace(body, r"\\([\\'])", "$1")
    return F.when(is_wrapped(t), body).otherwise(t)


def _trimmed(text) -> Column:
    return F.btrim(_col(text), F.lit(JSON_SPACE))


# Spark's JSON reader stops after the first complete value.  To see that a text is one value and nothing else, it is
# parsed as the first element of an array whose second and last element is this mark.
LAST = "end of text"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def _first_of_two(text: Column, mark: str, schema, is_mark, first) -> Column:
    """``first`` of the parsed array if it holds the text's one value and the mark, else null."""
    both = F.from_json(F.concat(F.lit("["), text, F.lit("," + mark + "]")), schema, JSON_OPTIONS)
    return _let(both, lambda v: F.when((F.size(v) == 2) & is_mark(F.get(v, F.lit(1))), first(v)))


def json_shape(text) -> Column:
    """``'array'``, ``'object'`` or ``'scalar'`` for text that parses whole as one JSON value, else null.

    NaN and Infinity are accepted as numbers.
    """
    t = _trimmed(text)
    opening = F.substring(t, 1, 1)
    shape = F.when(opening == "[", "array").when(opening == "{", "object").otherwise("scalar")
    return _first_of_two(t, f'"{LAST}"', "array<string>", lambda mark: mark == LAST, lambda v: shape)


def _without_quoted_specials(t: Column) -> Column:
    """Measures given as quoted NaN or Infinity become null, like any other quoted number."""
    quoted = F.contains(t, F.lit('"NaN"')) | F.contains(t, F.lit('Infinity"')) | F.contains(t, F.lit('INF"'))
    pattern = '"(' + "|".join(MEASURES) + r')"\s*:\s*"(NaN|[+-]?Infinity|[+-]?INF)"'
    return F.when(quoted, F.regexp_replace(t, pattern, '"$1":null')).otherwise(t)


def parse_snapshot(text) -> Column:
    """Parse a JSON array of quote objects (or one object, taken as a one-element array).

    Text that is not one whole JSON value, or an array holding a scalar, gives null.  Quoted numbers become null, unknown
    fields are ignored, names are case-sensitive and NaN stays NaN.
    """
    t = _without_quoted_specials(_trimmed(text))
    mark = f'{{"id":"{LAST}"}}'
    page = _first_of_two(t, f"[{mark}]", T.ArrayType(SNAPSHOT), lambda m: F.get(m, F.lit(0))["id"] == LAST, lambda v: F.get(v, F.lit(0)))
    single = _first_of_two(t, mark, SNAPSHOT, lambda m: m["id"] == LAST, lambda v: F.slice(v, 1, 1))
    return F.when(F.startswith(t, F.lit("[")), page).when(F.startswith(t, F.lit("{")), single)


def parse_record(text) -> Column:
    """Parse text as exactly one flat JSON object; anything else gives null fields."""
    t = _without_quoted_specials(_trimmed(text))
    found = _first_of_two(t, f'{{"id":"{LAST}"}}', SNAPSHOT, lambda m: m["id"] == LAST, lambda v: F.get(v, F.lit(0)))
    return F.when(F.startswith(t, F.lit("{")), found)


def decode_records(records: DataFrame, value: str = "value") -> DataFrame:
    """Add the decoding of each topic record as columns, with the reason it yields no quote.

    Adds ``payload`` (text after unwrapping), ``wrapped``, ``quotes`` (the
    parsed array) and ``reason``: null when the record yields at least one
    quote, else the first of ``null_value``, ``invalid_utf8``, ``unparseable``
    and ``no_quotes`` that applies.
    """
    raw = F.col(value)
    text = payload_text(raw)
    out = (
        records.withColumn("_text", text)
        .withColumn("wrapped", F.coalesce(is_wrapped("_text"), F.lit(False)))
        .withColumn("payload", unwrap_payload("_text"))
        .withColumn("quotes", parse_snapshot("payload"))
    )
    has_quote = F.exists("quotes", lambda q: q["id"].isNotNull())
    reason = (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit("null_value"))
        .when(F.col("_text").isNull(), F.lit("invalid_utf8"))
        .when(F.col("quotes").isNull(), F.lit("unparseable"))
        .when(~has_quote, F.lit("no_quotes"))
    )
    return out.withColumn("reason", reason).drop("_text")


def rows_with(df: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` where ``column`` is not null, filtered after the column is computed.

    A plain ``where`` on a decoded column is pushed below the projections that
    compute it, with the whole decoding inlined into the predicate.  Reading
    the column through an outer generator keeps the filter above them, so the
    payload is parsed once.
    """
    marked = df.select("*", F.explode_outer(F.array(F.col(column))).alias("_keep"))
    return marked.where(F.col("_keep").isNotNull()).drop("_keep")


def rows_where(df: DataFrame, condition: str) -> DataFrame:
    """Rows of ``df`` whose boolean ``condition`` column is true, filtered as in :func:`rows_with`."""
    flagged = df.withColumn("_flag", F.when(F.col(condition), F.lit(True)))
    return rows_with(flagged, "_flag").drop("_flag")


def explode_snapshot(df: DataFrame, array_col: str = "quotes", keep=()) -> DataFrame:
    """One row per non-null quote element with a non-null id, with its place from 1.

    ``keep`` names the record columns to carry along.  ``posexplode`` keeps the
    order of the page, so ``position`` is the element's place in the array.
    The outer form is used on purpose: for a plain explode Catalyst infers a
    ``size(array) > 0`` filter and pushes it below the parse with the whole
    decoding inlined, which evaluates the parse twice outside code generation.
    """
    exploded = df.select(*keep, F.posexplode_outer(array_col).alias("_pos", "_q"))
    return exploded.where(F.col("_q").isNotNull() & F.col("_q.id").isNotNull()).select(
        *keep,
        *[F.col("_q")[f].alias(f) for f in QUOTE_FIELDS],
        (F.col("_pos") + 1).cast("int").alias("position"),
    )


def quotes_json(position="position", fields=QUOTE_FIELDS) -> Column:
    """Aggregate expression: the group's quotes as one JSON array in position order.

    Nulls are written as JSON null and NaN or Infinity as bare tokens, so the
    text parses back to the same doubles with :func:`parse_snapshot`.
    """
    items = F.collect_list(F.struct(F.col(position).alias("_p"), F.struct(*fields).alias("_q")))
    ordered = F.transform(F.array_sort(items), lambda e: e["_q"])
    text = F.to_json(ordered, {"ignoreNullFields": "false"})
    measures = "|".join(MEASURES)
    return F.regexp_replace(text, '"(' + measures + ')":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def bytes_literal(text) -> Column:
    """Wrap text as a Python bytes literal, escaping backslashes and single quotes."""
    t = F.regexp_replace(_col(text), r"([\\'])", r"\\$1")
    return F.concat(F.lit("b'"), t, F.lit("'"))
