"""The topic's wire format: one UTF-8 JSON object with ``user_id``, ``item_id``, ``rating`` and ``timestamp``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewire.functions.json_fields import (
    INTEGER,
    NUMBER_OR_NAN,
    TEXT,
    parse_json_object,
)
from tastewire.functions.once import let, with_struct_fields

TOPIC_PARTITIONS = 3

# Payload fields, in serialisation order.
_PAYLOAD_FIELDS = {
    "user_id": INTEGER,
    "item_id": INTEGER,
    "rating": NUMBER_OR_NAN,
    "timestamp": TEXT,
}
# The standard producer format: no extra fields, plain decimal numbers, and a timestamp of digits and separators.
_INTEGER_PATTERN = r"-?+(?:0|[1-9]\d*+)"
_FAST_PATH_PATTERN = (
    rf'\{{"user_id": ?+({_INTEGER_PATTERN}), ?+"item_id": ?+({_INTEGER_PATTERN}), ?+'
    rf'"rating": ?+({_INTEGER_PATTERN}(?:\.\d++)?+), ?+"timestamp": ?+"([-0-9: ]*+)"\}}'
)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating`` and ``sent_at``, parsed from ``payload``. No records are dropped.

    A field of the wrong type is null, and all fields are null unless the payload is a single JSON object.
    Payloads in the standard producer format take a regex fast path; all others fall back to the slower JSON parser.
    """
    json_text = F.col("payload").cast("string")

    def parse_payload(groups: Column) -> Column:
        fast_path_fields = (
            groups[i].try_cast(field.sql_type).alias(name)
            for i, (name, field) in enumerate(_PAYLOAD_FIELDS.items())
        )
        return F.when(groups[0] != "", F.struct(*fast_path_fields)).otherwise(
            parse_json_object(json_text, _PAYLOAD_FIELDS)
        )

    # Non-standard payloads match the second alternative, which leaves all four capture groups empty.
    groups = F.split(
        F.regexp_replace(
            json_text, rf"(?s)\A(?:{_FAST_PATH_PATTERN}\z|.*)", "$1,$2,$3,$4"
        ),
        ",",
    )
    decoded = with_struct_fields(records, let(groups, parse_payload))
    return decoded.withColumn(
        "rating", F.col("rating").cast("float")
    ).withColumnRenamed("timestamp", "sent_at")


def encode_events(
    events: DataFrame, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Serialise each event as a record, keyed and hash-partitioned by user so that each user stays in one partition."""
    json_text = F.to_json(
        F.struct("user_id", "item_id", "rating", F.col("sent_at").alias("timestamp"))
    )
    # JSON has no infinity literal, so write 1e999, which overflows to infinity when parsed.
    infinity_json = F.regexp_replace(
        json_text, r'"rating":"(?<sign>-?)Infinity"', '"rating":${sign}1e999'
    )
    return events.select(
        F.pmod(F.xxhash64(F.col("user_id").cast("bigint")), F.lit(num_partitions))
        .cast("int")
        .alias("partition_no"),
        F.col("user_id").cast("string").cast("binary").alias("record_key"),
        F.when(F.abs("rating") == float("inf"), infinity_json)
        .otherwise(json_text)
        .cast("binary")
        .alias("payload"),
    )
