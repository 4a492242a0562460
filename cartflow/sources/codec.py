"""JSON wire format of purchase events.

Decoding parses each message value once, keeping how every field was written,
and takes the fields that fit the fixed event schema; encoding builds the
value with ``to_json`` and keys each message by customer, so that one
customer's events share a topic partition. Both stay inside Spark's JVM expressions and work on streams as on tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartflow.operators.enrich import with_event_time
from cartflow.schema import EVENT_FIELDS, EVENT_SCHEMA, extend

CORRUPT_COLUMN = "corrupt_record"
#: The columns of a record that are set aside with it.
QUARANTINED = ("topic", "partition", "offset", "key", "value")
#: The fields that daily figures are made of.
DAILY_FIELDS = ("event_id", "timestamp", "total_amount")

#: How a VARIANT says that a value was written, for each type that it may be read as.
WRITTEN_AS = {
    T.StringType: ["STRING", "BIGINT", "DECIMAL", "DOUBLE"],
    T.IntegerType: ["BIGINT"],
    T.DoubleType: ["BIGINT", "DECIMAL", "DOUBLE"],
    T.BooleanType: ["BOOLEAN"],
    T.StructType: ["OBJECT"],
}

_QUOTED_NON_FINITE = '"(unit_price|total_amount|discount_percentage)":"(NaN|Infinity|-Infinity)"'


def value_text(value: Column | str = "value") -> Column:
    """The message value as UTF-8 text."""
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def _only_object(schema: T.StructType) -> Column:
    """The value's JSON object read by ``schema``, in an array of one; null in it unless the value is exactly one well-formed object.

    Spark's reader stops after the first complete value. The text is therefore
    read as the first of two array elements, the second of which holds a hash
    of the text: only if both are there, and nothing else, was all of it read.
    """
    text = value_text()
    check = F.xxhash64(text)
    framed = F.concat(F.lit("["), text, F.lit(',{"_check":'), check, F.lit("}]"))
    parts = F.from_json(framed, T.ArrayType(extend(schema, ("_check", T.LongType()))), {"allowSingleQuotes": "false"})
    return F.transform(F.array(parts), lambda p: F.when((F.size(p) == 2) & (p[1]["_check"] == check), p[0]))


def _leaves(event: Column, schema: T.StructType, kind: type) -> list[Column]:
    """The fields of ``event`` of one type, those of nested objects included."""
    own = [event[f.name] for f in schema.fields if isinstance(f.dataType, kind)]
    return own + [leaf for f in schema.fields if isinstance(f.dataType, T.StructType) for leaf in _leaves(event[f.name], f.dataType, kind)]


def _variants(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.VariantType()) for f in fields])


def with_written(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Adds ``written``: the ``fields`` of each value's JSON object as VARIANTs that keep how they were written, or null."""
    return records.select("*", F.explode(_only_object(_variants(fields))).alias("written"))


def _in_doubt(event: Column, schema: T.StructType) -> Column:
    """Whether a typed field may hide a value that does not fit: it is null, or Spark took what was written in another type.

    That is a boolean, object or array as text, and a quoted NaN or infinity as a number.
    """
    look_alike = F.exists(F.array(*_leaves(event, schema, T.StringType)), lambda v: v.isNull() | v.rlike(r"\A(?:true\z|false\z|\{|\[)"))
    others = [v.isNull() for kind in (T.IntegerType, T.BooleanType) for v in _leaves(event, schema, kind)]
    not_finite = [~(F.abs(v) < float("inf")) | v.isNull() for v in _leaves(event, schema, T.DoubleType)]
    return reduce(Column.__or__, [look_alike, *others, *not_finite])


def _judged(written: Column, event: Column, schema: T.StructType, finite_only: bool, prefix: str = "") -> list[Column]:
    """For each field its name, how it was written, how it may be written, and whether its typed value was lost."""
    rows = []
    for f in schema.fields:
        v, typed = (F.try_variant_get(written, f"$.{f.name}", "variant") if prefix else written[f.name]), event[f.name]
        lost = typed.isNull() | ~(F.abs(typed) < float("inf")) if finite_only and isinstance(f.dataType, T.DoubleType) else typed.isNull()
        kind = F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
        rows.append(F.struct(F.lit(prefix + f.name).alias("name"), kind.alias("kind"), F.lit(WRITTEN_AS[type(f.dataType)]).alias("fits"), lost.alias("lost")))
        if isinstance(f.dataType, T.StructType):
            rows += _judged(v, typed, f.dataType, finite_only, f"{f.name}.")
    return rows


def _fitting(event: Column, schema: T.StructType, prefix: str = "") -> list[Column]:
    """The typed fields without those named in ``misfits``."""
    fields = []
    for f in schema.fields:
        v = event[f.name]
        if isinstance(f.dataType, T.StructType):
            v = F.when(v.isNotNull(), F.struct(*_fitting(v, f.dataType, f"{f.name}.")))
        fields.append(F.when(~F.array_contains("misfits", prefix + f.name), v).alias(f.name))
    return fields


def with_fields(records: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = EVENT_FIELDS, finite_only: bool = False) -> DataFrame:
    """Each record's ``value``, the columns in ``keep`` prefixed ``record_``, and the value's typed event ``fields``.

    Text takes strings and numbers, ``quantity`` whole numbers written without
    fraction or exponent, doubles any number, NaN included. Keys are taken by
    their exact name. ``is_object`` tells whether the value is exactly one
    well-formed JSON object, and ``misfits`` names the fields in it whose value
    does not fit, in schema order, with ``location.city`` for one inside. JSON
    null always fits; with ``finite_only``, NaN and infinity do not.

    Each value is parsed once. Only where a field is missing or may have been
    written in another type is it parsed again, with every field as a VARIANT
    that keeps how it was written. Both parses stand behind an ``explode``:
    filters on decoded columns would otherwise be pushed below them, and each
    would parse the value again.
    """
    schema = T.StructType([EVENT_SCHEMA[f] for f in fields])
    event = F.col("_event")

    def misfits(written: Column) -> Column:
        wrong = lambda f: (f["kind"] != "VOID") & (f["lost"] | ~F.array_contains(f["fits"], f["kind"]))
        return F.transform(F.filter(F.array(*_judged(written, event, schema, finite_only)), wrong), lambda f: f["name"])

    again = F.when(event.isNotNull() & _in_doubt(event, schema), F.transform(_only_object(_variants(fields)), misfits)).otherwise(F.array(F.array().cast("array<string>")))
    kept = [f"record_{k}" for k in keep]
    parsed = records.select("value", *[F.col(k).alias(f"record_{k}") for k in keep], F.explode(_only_object(schema)).alias("_event"))
    return parsed.withColumn("misfits", F.explode(again)).select("value", *kept, *_fitting(event, schema), event.isNotNull().alias("is_object"), "misfits")


def decode_events(records: DataFrame, keep_corrupt: bool = False, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Topic records to typed events with event time, one row per record.

    Key, partition, offset and broker time are dropped; use
    ``decode_records`` to keep them.
    """
    return decode_records(records, keep=(), keep_corrupt=keep_corrupt, fields=fields)


def decode_records(
    records: DataFrame,
    keep: Sequence[str] = ("topic", "partition", "offset"),
    keep_corrupt: bool = False,
    fields: Sequence[str] = EVENT_FIELDS,
) -> DataFrame:
    """Like ``decode_events`` but keeps the named record columns, prefixed ``record_``.

    A field whose JSON value does not fit its type is null and the others
    survive; a null, empty, malformed or non-object value gives only nulls.
    ``keep_corrupt`` adds ``corrupt_record``: the text of a value that did not
    decode cleanly. ``fields`` limits the parse to what a query needs; it has
    to name ``timestamp``, and all fields for ``keep_corrupt``.
    """
    decoded = with_event_time(with_fields(records, keep, fields))
    extra = []
    if keep_corrupt:
        text = F.nullif(value_text(), F.lit(""))
        extra = [F.when(~F.col("is_object") | (F.size("misfits") > 0), text).alias(CORRUPT_COLUMN)]
    return decoded.select(*fields, "event_timestamp", "event_date", *extra, *[f"record_{k}" for k in keep])


def undecodable_records(records: DataFrame) -> DataFrame:
    """Records whose value is not a usable event, with the first reason that applies.

    ``empty`` (null or no bytes), ``malformed`` (not a well-formed JSON
    object), or ``bad_type`` (a field holds a value of the wrong type).
    """
    found = with_fields(records, keep=QUARANTINED)
    reason = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
        .when(~F.col("is_object"), F.lit("malformed"))
        .when(F.size("misfits") > 0, F.lit("bad_type"))
    )
    return found.select(*[F.col(f"record_{c}").alias(c) for c in QUARANTINED], reason.alias("reason")).where("reason is not null")


def encode_events(events: DataFrame) -> DataFrame:
    """Typed events to keyed JSON messages (``key``, ``value`` binary).

    The value holds exactly the 17 event fields, nulls written as JSON null,
    non-ASCII text as raw UTF-8 and NaN as the ``NaN`` token, which decodes
    back to NaN. The key is ``customer_id`` in UTF-8, null when it is null or
    empty, so Kafka spreads keyless events over partitions.
    """
    body = F.to_json(F.struct(*[F.col(f) for f in EVENT_FIELDS]), {"ignoreNullFields": "false"})
    # Spark quotes non-finite doubles ("NaN"); write them as the bare tokens
    # NaN / Infinity / -Infinity so they read back as numbers, not text.
    doubles = [F.col(f.name) for f in EVENT_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]
    non_finite = F.lit(False)
    for d in doubles:
        non_finite = non_finite | F.isnan(d) | d.isin(float("inf"), float("-inf"))
    body = F.when(non_finite, F.regexp_replace(body, _QUOTED_NON_FINITE, '"$1":$2')).otherwise(body)
    key = F.nullif(F.col("customer_id"), F.lit(""))
    return events.select(key.cast("binary").alias("key"), body.cast("binary").alias("value"))
