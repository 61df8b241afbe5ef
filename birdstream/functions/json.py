"""Strict reading of JSON message payloads, kept on the JVM.

Every message on the post topic is JSON text that may be broken in many ways.
The jobs agree on one rule: a payload counts only when it is exactly one
RFC 8259 JSON text.  Spark's ``try_parse_json`` already refuses a byte-order
mark, single quotes, unquoted names, raw control characters inside strings,
``NaN``, leading zeros, comments and trailing commas, but it stops reading
after the first complete value, so ``{"a":1} x`` would pass.  ``strict_json``
closes that gap without leaving the JVM:

* the text is parsed inside ``[`` and ``]``: anything after the first value
  other than whitespace, a comma or a closing bracket now breaks the parse,
  and a comma shows up as a second array element;
* the text is also scanned inside ``{"k":`` and ``}`` with
  ``json_object_keys``: a stray ``]`` right after the value, the one case the
  array wrapper cannot see, breaks that scan.

The value is read once into a ``VARIANT``; fields are then pulled from it by
path.  Duplicate member names resolve to the last one, which needs the session
setting applied by :func:`birdstream.session.prepare`.

Helpers here return Column expressions only, so they serve batch and
streaming plans alike and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names that schema_of_variant gives to JSON numbers.
_NUMBER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"
# JSON numbers written without fraction or exponent.
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"
# A string that reads as a count: optional minus sign and ASCII digits.
_DIGITS = r"\A-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_wrapped(text) -> Column:
    """The text parsed inside ``[`` and ``]`` (NULL when that fails)."""
    return F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))


def object_wrapped_keys(text) -> Column:
    """Number of members of ``{"k":`` + text + ``}`` (NULL or -1 when that fails)."""
    return F.size(F.json_object_keys(F.concat(F.lit('{"k":'), _col(text), F.lit("}"))))


def strict_from(wrapped, keys) -> Column:
    """The strict-JSON variant given :func:`array_wrapped` and
    :func:`object_wrapped_keys` of the same text."""
    wrapped, keys = _col(wrapped), _col(keys)
    root = F.variant_get(wrapped, "$[0]", "variant")
    single = root.isNotNull() & F.variant_get(wrapped, "$[1]", "variant").isNull()
    return F.when(single & (keys == 1), root)


def strict_json(text) -> Column:
    """VARIANT of ``text`` when it is one strict JSON text, else NULL.

    A JSON ``null`` text gives a variant null, which is not SQL NULL, so
    ``strict_json(v).isNotNull()`` means "is valid JSON".  Jobs over many
    fields use :func:`birdstream.operators.posts.with_doc`, which runs the two
    scans once per record.
    """
    return strict_from(array_wrapped(text), object_wrapped_keys(text))


def is_object_text(text) -> Column:
    """True when the text starts, after JSON whitespace, with ``{``.

    Combined with a non-null :func:`strict_json` this means the top level is an
    object, without building a schema string of the whole document.
    """
    return _col(text).rlike(r"^[ \t\n\r]*\{")


def member(doc, path: str) -> Column:
    """The value at ``path`` as a VARIANT: SQL NULL when absent, a variant
    null for a JSON ``null``."""
    return F.variant_get(_col(doc), path, "variant")


def has_member(doc, path: str) -> Column:
    """True when ``path`` exists, whatever its value, JSON ``null`` included."""
    return member(doc, path).isNotNull()


def json_type(value) -> Column:
    """Type name of a VARIANT value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(_col(value))


def string_value(value) -> Column:
    """The text of a VARIANT that holds a JSON string, else NULL."""
    value = _col(value)
    return F.when(json_type(value) == "STRING", F.variant_get(value, "$", "string"))


def string_member(doc, path: str) -> Column:
    """The JSON string at ``path``, NULL when absent or of another type."""
    return string_value(member(doc, path))


def nonempty_string_member(doc, path: str) -> Column:
    """The JSON string at ``path`` when it is not empty, else NULL."""
    s = string_member(doc, path)
    return F.when(s != "", s)


def is_integer_value(value) -> Column:
    """True when a VARIANT holds a JSON number written as an integer."""
    return json_type(value).rlike(_INTEGER_TYPE)


def readable_count(value) -> Column:
    """Read a count from a VARIANT, NULL when unreadable.

    Readable: a JSON number, truncated toward zero, or a string of an optional
    minus sign and ASCII digits; either must fit in 64 bits.  Booleans, other
    strings, objects, arrays and nulls are unreadable.
    """
    value = _col(value)
    kind = json_type(value)
    text = F.variant_get(value, "$", "string")
    return (
        F.when(kind.rlike(_NUMBER_TYPE), F.try_variant_get(value, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("bigint"))
    )


# A number after the name id_str.  Inside a JSON string its quotes would be escaped.
_NUMBER_ID = r'(?<!\\)("id_str"[ \t\n\r]*:[ \t\n\r]*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=[ \t\n\r]*[,}])'


def id_at(doc, path: str, text="value", allow_boolean: bool = True) -> Column:
    """The ``id_str`` at ``path`` of a document as its id, NULL when not usable.

    A non-empty string is taken as is, a number as it is written in ``text``,
    the JSON text of ``doc``, and, when ``allow_boolean``, ``true``/``false`` as
    text.  Null, empty strings, objects and arrays give NULL.

    Parsing rewrites some numbers (``1.50``, ``1e3``).  Only where an id is a
    number, that one field is read again with such ids in quotes.
    """
    value = member(doc, path)
    kind = json_type(value)
    found = F.variant_get(value, "$", "string")
    names, schema = path.removeprefix("$.").split("."), "STRING"
    for name in reversed(names):
        schema = f"STRUCT<{name}: {schema}>"
    as_written = F.from_json(F.regexp_replace(_col(text), _NUMBER_ID, '$1"$2"'), schema)
    for name in names:
        as_written = as_written[name]
    out = F.when((kind == "STRING") & (found != ""), found).when(kind.rlike(_NUMBER_TYPE), as_written)
    if allow_boolean:
        out = out.when(kind == "BOOLEAN", found)
    return out


# ---------------------------------------------------------------------------
# Fields of a post, read from the document variant of a strict-JSON value.
# ---------------------------------------------------------------------------


def post_id(doc, allow_boolean: bool = True, text="value") -> Column:
    """Top-level ``id_str`` as a document id; ``text`` is the JSON text of ``doc`` (see :func:`id_at`)."""
    return id_at(doc, "$.id_str", text, allow_boolean)


def author_id(doc) -> Column:
    """``user.id_str`` when ``user`` is an object and the id a non-empty string."""
    return nonempty_string_member(doc, "$.user.id_str")


def user_followers(doc) -> Column:
    """Readable ``user.followers_count`` of the top-level user, else NULL."""
    return readable_count(member(doc, "$.user.followers_count"))


def follower_count(doc) -> Column:
    """Follower count for the follower filter: every failure reads as 0."""
    return F.coalesce(user_followers(doc), F.lit(0).cast("bigint"))


def embedded_ids(doc) -> Column:
    """Ids of every post in a message: its own, the retweeted one, and both inside an envelope's ``payload``."""
    paths = ["$.id_str", "$.retweeted_status.id_str", "$.payload.id_str", "$.payload.retweeted_status.id_str"]
    return F.array_compact(F.array(*[id_at(doc, path) for path in paths]))


def post_text(doc) -> Column:
    """Top-level ``text`` when it is a JSON string."""
    return string_member(doc, "$.text")


def deleted_id(doc) -> Column:
    """Id named by a delete notice: a non-empty string at ``delete.status.id_str``."""
    return nonempty_string_member(doc, "$.delete.status.id_str")


# Epoch milliseconds of 0001-01-01 and 9999-12-31T23:59:59.999, the timestamp range.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999


def epoch_millis_time(value) -> Column:
    """Timestamp from epoch milliseconds held as a JSON number or digit string."""
    return millis_time(readable_count(value))


def millis_time(millis: Column) -> Column:
    """Timestamp from epoch milliseconds, NULL outside the years 1 to 9999."""
    return F.when(millis.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(millis))
