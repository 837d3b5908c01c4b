"""Parse and strictly validate untrusted feed rows delivered as JSON Lines.

Spark's JSON reader is lenient: it accepts the string "NaN" as a number and ignores trailing content after
the first value. Each payload is therefore parsed once into a variant, and each field's JSON type is
validated against the declared schema before it is cast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    IntegralType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from celltrail.feed import CHANGE_TYPE, CHANGE_TYPES, COMMIT_TIME, FEED_COLUMNS
from celltrail.functions.cells import is_finite
from celltrail.functions.columns import column, quote_identifiers
from celltrail.functions.times import parse_iso_timestamp
from celltrail.scratch import materialize
from celltrail.session import temporary_settings

REASON = "reason"

# Keep the last value of a duplicate JSON key. Spark reads this setting during both planning and execution.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line's ``payload`` into the feed's columns, adding a rejection ``REASON`` if it is invalid.

    A valid payload is a single JSON object with a known change type, a version and a commit time, whose
    other fields match their declared type, are null or are missing. Extra fields are ignored. Lines
    are parsed eagerly, and the payload is retained only for invalid ones.
    """
    with temporary_settings(lines.sparkSession, _JSON_SETTINGS):
        return materialize(
            _parse_and_validate(lines, schema).withColumn(
                "payload", when(isnotnull(REASON), col("payload"))
            )
        )


def with_commit_time(lines: DataFrame) -> DataFrame:
    """Add each payload's commit time, or null if it cannot be parsed, without validating the other fields.

    Lines are parsed eagerly, and the payload is retained only for those without a commit time.
    """
    commit_time = _cast_field(StructField(COMMIT_TIME, TimestampType()))
    with temporary_settings(lines.sparkSession, _JSON_SETTINGS):
        parsed_df = (
            _with_json_fields(lines)
            .withColumn(COMMIT_TIME, commit_time)
            .drop("_fields")
        )
        return materialize(
            parsed_df.withColumn("payload", when(isnull(COMMIT_TIME), col("payload")))
        )


def _parse_and_validate(lines: DataFrame, schema: StructType) -> DataFrame:
    parsed_df = _with_json_fields(lines).select(
        "*", *[_cast_field(field).alias(field.name) for field in schema]
    )
    reason = when(isnull("_fields"), "not_a_json_object")
    for field in schema:
        has_value = _json_type(field.name) != "VOID"
        reason = reason.when(
            column(field.name).isNull() & has_value, f"bad_value:{field.name}"
        )
    for name in FEED_COLUMNS:
        reason = reason.when(isnull(name), f"missing:{name}")
    reason = reason.when(
        ~col(CHANGE_TYPE).isin(*CHANGE_TYPES), f"bad_value:{CHANGE_TYPE}"
    )
    return parsed_df.select(
        *quote_identifiers([*lines.columns, *schema.names]), reason.alias(REASON)
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``, a map from field names to JSON values, or null if the payload is not a single object.

    To detect trailing content, the payload is wrapped in a JSON array as ``[payload, hash]``. If anything follows
    the payload's first value, the array is malformed or its second element does not match the hash.
    """
    payload_hash = xxhash64("payload")
    wrapped = try_parse_json(
        concat(lit("["), "payload", lit(","), payload_hash.cast("string"), lit("]"))
    )
    is_single_value = try_variant_get("_sealed", "$[1]", "long") == payload_hash
    fields = when(
        is_single_value, try_variant_get("_sealed", "$[0]", "map<string,variant>")
    )
    # Exploding a one-element array blocks predicate pushdown, which would make later filters reparse the payload.
    return (
        lines.withColumn("_sealed", wrapped)
        .withColumn("_fields", explode_outer(array(fields)))
        .drop("_sealed")
    )


def _json_value(name: str) -> Column:
    return try_element_at("_fields", lit(name))


def _json_type(name: str) -> Column:
    return schema_of_variant(_json_value(name))


def _cast_field(field: StructField) -> Column:
    """Cast a JSON field to its declared type, returning null on a missing value, type mismatch or overflow."""
    target_type = field.dataType
    json_type = _json_type(field.name)
    if isinstance(target_type, TimestampType):
        return parse_iso_timestamp(_json_value(field.name).try_cast("string"))
    value = _json_value(field.name).try_cast(target_type)
    if isinstance(target_type, IntegralType):
        return when(json_type == "BIGINT", value)
    if isinstance(target_type, NumericType):
        return when(
            (json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL"))
            & is_finite(value),
            value,
        )
    if isinstance(target_type, BooleanType):
        return when(json_type == "BOOLEAN", value)
    return value
