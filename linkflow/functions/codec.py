"""JSON encoding and decoding of position messages.

A message value is the UTF-8 text of one JSON object with the nine position
fields.  Decoding follows the consumer's fixed schema: keys match exactly
(case-sensitive), unknown keys are ignored, missing keys give null, a value
of the wrong type nulls only its own field, and a value that is null, empty
or not a JSON object nulls all nine fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.schema import POSITION_FIELDS, POSITION_SCHEMA

_CORRUPT = "_corrupt_message"

# Decoder options: NaN and Infinity are accepted as numbers (producers write
# pandas floats as they are), and the parser keeps the fields it could read.
_DECODE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"}

_CHECK_SCHEMA = T.StructType(
    list(POSITION_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType())]
)


def _text(value: str | Column) -> Column:
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


# A message that Spark's reader is sure to read right: one flat object of the nine
# keys with plain strings and numbers.  Nearly all messages match.
_GAP = r"[ \t\r\n]*+"
_NUMBER = r"-?(?:0|[1-9][0-9]{0,15}+)(?:\.[0-9]{1,17}+)?+"
_WHOLE = r"-?(?:0|[1-9][0-9]{0,15}+)(?![0-9.eE])"
_FIELD = "(?:" + "|".join((
    rf'"(?:name|orig|dest|link)"{_GAP}:{_GAP}(?:"[^"\\\x00-\x1f]*+"|{_WHOLE}|null)',
    rf'"(?:t|x|s|v)"{_GAP}:{_GAP}(?:{_NUMBER}|NaN|-?Infinity|null)',
    rf'"dn"{_GAP}:{_GAP}(?:-?(?:0|[1-9][0-9]{{0,8}}+)|null)')) + ")"
_PLAIN = rf"\A{_GAP}\{{{_GAP}{_FIELD}(?:{_GAP},{_GAP}{_FIELD}){{0,8}}+{_GAP}\}}{_GAP}\z"

_WHOLE_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _checked(text: Column, names: tuple[str, ...] = POSITION_FIELDS) -> Column:
    """Struct of ``object`` (the text is one whole JSON object), ``wrong`` (a
    field has a value of the wrong type) and ``position`` (the fields ``names``).

    The message is read as it stands, so that each field's own type can be checked.
    """
    as_sent = T.StructType([
        T.StructField("messages", T.ArrayType(T.StructType([T.StructField(f, T.VariantType()) for f in names]))),
        T.StructField("end", T.LongType())])

    def read(sent: Column) -> Column:
        whole = (F.size(sent["messages"]) == 1) & (sent["end"] == F.xxhash64(text))
        message = F.when(whole, F.get(sent["messages"], F.lit(0)))
        fields, wrong = [], F.lit(False)
        for name in names:
            field = POSITION_SCHEMA[name]
            value = message[field.name]
            kind = F.schema_of_variant(value)
            fits = kind.isin(*_WHOLE_TYPES)
            if not isinstance(field.dataType, T.IntegerType):
                fits = fits | kind.isin("FLOAT", "DOUBLE") | kind.startswith("DECIMAL")
            if isinstance(field.dataType, T.StringType):
                fits = fits | (kind == "STRING")
            read_as = F.when(fits, F.try_variant_get(value, "$", field.dataType.simpleString()))
            if isinstance(field.dataType, T.StringType):
                # A number gives its text as it was written.
                written = F.regexp_extract(text, rf'"{name}"{_GAP}:{_GAP}(-?[0-9][0-9.eE+-]*+)', 1)
                read_as = F.when(fits & (kind != "STRING") & (written != ""), written).otherwise(read_as)
            fields.append(read_as.alias(field.name))
            wrong = wrong | (kind.isNotNull() & (kind != "VOID") & read_as.isNull())
        return F.struct(message.isNotNull().alias("object"), wrong.alias("wrong"),
                        F.struct(*fields).alias("position"))

    # The parser ignores what follows a whole value, so the text is put inside
    # one, with its hash behind it.  The outer array hands the one parse to all the checks.
    wrapped = F.concat(F.lit('{"messages":['), text, F.lit('],"end":'), F.xxhash64(text).cast("string"), F.lit("}"))
    sent = F.from_json(wrapped, as_sent, {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    return F.get(F.transform(F.array(sent), read), F.lit(0))


def decode_value(value: str | Column = "value", strict: bool = True,
                 fields: tuple[str, ...] = POSITION_FIELDS) -> Column:
    """Struct of the position fields, or only of ``fields``, decoded from a message value.

    The struct itself is null for a null or empty value; in every other case
    it is a struct whose fields are null where decoding failed.

    Spark's JSON reader is lenient: a quoted "NaN" or "Infinity" reads as a
    number, an object, array or boolean in a text field as its JSON text, and
    whatever follows the object is ignored.  Messages that are not plainly
    clean are therefore read field by field with their types checked;
    ``strict=False`` leaves that out.
    """
    text = _text(value)
    decoded = F.from_json(text, T.StructType([POSITION_SCHEMA[f] for f in fields]), _DECODE_OPTIONS)
    if not strict:
        return decoded
    return F.when(text.rlike(_PLAIN), decoded).when(F.length(text) > 0, _checked(text, fields)["position"])


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = (),
                    fields: tuple[str, ...] = POSITION_FIELDS,
                    strict: bool = True) -> DataFrame:
    """Decode ``value`` into position columns, keeping ``keep`` message columns.

    Pass a subset of ``fields`` when only a few are needed; no others are parsed.
    ``strict`` is passed to :func:`decode_value`.
    """
    decoded = messages.select(*keep, decode_value("value", strict, fields).alias("_pos"))
    return decoded.select(*keep, *[F.col(f"_pos.{f}").alias(f) for f in fields])


def encode_positions(positions: DataFrame) -> Column:
    """Binary message value holding all nine fields of each row as JSON.

    Null fields are written as JSON null rather than dropped, so every
    message carries exactly the nine keys; doubles are written so they read
    back to the same value.
    """
    record = F.struct(*[F.col(f) for f in POSITION_FIELDS])
    text = F.to_json(record, {"ignoreNullFields": "false"})
    bare = F.regexp_replace(text, r'"(t|x|s|v)":"(NaN|-?Infinity)"', '"$1":$2')
    return F.encode(bare, "UTF-8")


def is_bad_message(value: str | Column = "value", strict: bool = True) -> Column:
    """True when a message cannot be decoded cleanly.

    Bad means: a null or empty value, text that is not one whole JSON object,
    or one of the nine keys holding a value of the wrong type (``dn`` must be
    an integer; ``t``, ``x``, ``s``, ``v`` numbers, NaN allowed).  Missing
    and extra keys are fine, and JSON null is allowed for any field.
    ``strict=False`` lets pass what Spark's reader accepts leniently (see
    :func:`decode_value`).
    """
    if strict:
        text = _text(value)
        checked = _checked(text)
        return F.when(text.rlike(_PLAIN), F.lit(False)).otherwise(
            F.coalesce(~checked["object"] | checked["wrong"], F.lit(True)))
    value = F.col(value) if isinstance(value, str) else value
    checked = F.from_json(
        _text(value), _CHECK_SCHEMA, {**_DECODE_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT}
    )
    return (
        value.isNull()
        | (F.length(value) == 0)
        | checked.isNull()
        | checked.getField(_CORRUPT).isNotNull()
    )


def payload_keys(value: str | Column = "value") -> Column:
    """Distinct top-level keys of a JSON-object value, as decoded text.

    Null when the value is not one whole JSON object.  The payload is read as
    a map of raw values, which accepts NaN numbers that a strict JSON reader
    would reject.
    """
    text = _text(value)
    as_map = F.from_json(text, T.MapType(T.StringType(), T.StringType()), _DECODE_OPTIONS)
    return F.when(text.rlike(_PLAIN) | _checked(text, ("t",))["object"], F.array_distinct(F.map_keys(as_map)))


# Expected-result SQL (DuckDB dialect): the nine decoded fields of every row of a
# view named ``position_messages``, following the same rules as
# ``decode_value``.  DuckDB's JSON reader rejects the NaN token, so NaN
# values are first rewritten into a marker string and turned back into NaN
# for the number fields.  The statement is a WITH prefix ending in a
# relation named ``decoded``; append a SELECT over it.
DECODED_MESSAGES_SQL = r"""
WITH src AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0
                 THEN regexp_replace(decode(value), '(:\s*)NaN\b', '\1"__nan_token__"', 'g')
            END AS j
  FROM position_messages),
obj AS (
  SELECT *, CASE WHEN j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS o
  FROM src),
decoded AS (
  SELECT *,
    CASE WHEN json_type(o, '$.name') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(o, '$.name') END AS name,
    CASE WHEN json_type(o, '$.dn') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(o, '$.dn') AS INTEGER) END AS dn,
    CASE WHEN json_type(o, '$.orig') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(o, '$.orig') END AS orig,
    CASE WHEN json_type(o, '$.dest') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(o, '$.dest') END AS dest,
    CASE WHEN json_type(o, '$.t') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(o, '$.t') AS DOUBLE)
         WHEN json_extract_string(o, '$.t') = '__nan_token__' THEN CAST('NaN' AS DOUBLE) END AS t,
    CASE WHEN json_type(o, '$.link') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
         THEN json_extract_string(o, '$.link') END AS link,
    CASE WHEN json_type(o, '$.x') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(o, '$.x') AS DOUBLE)
         WHEN json_extract_string(o, '$.x') = '__nan_token__' THEN CAST('NaN' AS DOUBLE) END AS x,
    CASE WHEN json_type(o, '$.s') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(o, '$.s') AS DOUBLE)
         WHEN json_extract_string(o, '$.s') = '__nan_token__' THEN CAST('NaN' AS DOUBLE) END AS s,
    CASE WHEN json_type(o, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(o, '$.v') AS DOUBLE)
         WHEN json_extract_string(o, '$.v') = '__nan_token__' THEN CAST('NaN' AS DOUBLE) END AS v
  FROM obj)
"""
