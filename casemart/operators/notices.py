"""Parse the JSON event notifications that an object store sends when files are uploaded.

Each delivery's `payload` contains an array of records. A record is a valid upload notification if
its bucket and key are both non-empty strings. Malformed payloads never raise an error.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    format_string,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
)

from casemart.functions.text import decode_object_key
from casemart.operators.reshape import with_pushdown_barrier

# Records are parsed individually so that a malformed one does not affect the others. Name and key
# are variants because a string field would silently coerce a number or an object to text.
PAYLOAD_SCHEMA = "struct<Records: array<string>>"
RECORD_SCHEMA = """struct<s3: struct<
    bucket: struct<name: variant>,
    object: struct<key: variant, sequencer: string>>>"""

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_notifications(deliveries: DataFrame) -> DataFrame:
    """Return the `bucket`, decoded `object_key` and `sequencer` of every valid notification."""
    records = _with_records(deliveries.select("payload")).select(
        explode_outer("records")
    )
    notifications = _with_notification(records.toDF("record")).dropna(subset="bucket")
    return notifications.select("bucket", "object_key", "sequencer")


def with_first_notification(deliveries: DataFrame) -> DataFrame:
    """Add the notification fields from each delivery's first record, and the count of `records`.

    The fields are `bucket`, the undecoded `event_key`, `object_key` and `sequencer`. All are null
    if the first record is not a valid notification.
    """
    record_columns = {"record": get("records", 0), "records": array_size("records")}
    return _with_notification(_with_records(deliveries).withColumns(record_columns))


def reconcile_arrivals(uploads: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile uploads with notifications per object, flagging missing files or notifications."""
    key_cols = ("bucket", "object_key")
    notification_counts = (
        parse_notifications(deliveries).groupBy(*key_cols, "sequencer").count()
    )
    status = (
        when(col("uploads") == 0, "no_file")
        .when(col("announced") < col("uploads"), "unannounced")
        .otherwise("ok")
    )
    return (
        uploads.select(*key_cols, "upload_id")
        .unionByName(notification_counts, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            count("upload_id").alias("uploads"),
            coalesce(F.sum("count"), lit(0)).alias("notices"),
            count("count").alias("announced"),
        )
        .withColumn("status", status)
    )


def _with_records(deliveries: DataFrame) -> DataFrame:
    # `from_json` stops after the first value. Append a sentinel that no sender can guess: parsing
    # it proves that the payload is not truncated and has no trailing content.
    sentinel = uuid.uuid4().hex
    wrapped_payload = concat(
        lit("["), "payload", lit(f',{{"Records": ["{sentinel}"]}}]')
    )
    is_complete = get("pair", 1)["Records"] == lit([sentinel])

    # A double-encoded record parses like a real object, but always contains backslash escapes.
    def keep_if_object(record: Column, index: Column) -> Column:
        path = format_string("$.Records[%d].s3", index)
        is_object = call_function("get_json_object", col("payload"), path).isNotNull()
        return when(~col("payload").contains("\\") | is_object, record)

    records = when(is_complete, transform(get("pair", 0)["Records"], keep_if_object))
    return (
        deliveries.withColumn(
            "pair", from_json(wrapped_payload, f"array<{PAYLOAD_SCHEMA}>", _STRICT_JSON)
        )
        .withColumn("records", records)
        .drop("payload", "pair")
    )


def _with_notification(df: DataFrame) -> DataFrame:
    fields = {
        "bucket": col("record.s3.bucket.name"),
        "event_key": col("record.s3.object.key"),
        "sequencer": col("record.s3.object.sequencer"),
    }
    is_notification = _is_non_empty_string(col("bucket")) & _is_non_empty_string(
        col("event_key")
    )
    string_fields = {
        name: when(col("is_notice"), col(name).cast("string")) for name in fields
    }
    return with_pushdown_barrier(
        df.withColumn("record", from_json("record", RECORD_SCHEMA))
        .withColumns(fields)
        .withColumn("is_notice", is_notification)
        .withColumns(string_fields)
        .withColumn("object_key", decode_object_key(col("event_key")))
        .drop("record", "is_notice")
    )


def _is_non_empty_string(value: Column) -> Column:
    return (schema_of_variant(value) == "STRING") & (value.cast("string") != "")
