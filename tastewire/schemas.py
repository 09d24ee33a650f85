"""Schemas and field names for the input datasets."""

EVENT_FIELDS = ("user_id", "item_id", "rating", "sent_at")
RATING_FIELDS = ("user_id", "item_id", "rating", "rated_at")
USER_ITEM_KEY = ("user_id", "item_id")

RATING_SCHEMA = "user_id BIGINT, item_id BIGINT, rating FLOAT, rated_at BIGINT"
TOPIC_RECORD_SCHEMA = "partition_no INT, record_offset BIGINT, arrived_at TIMESTAMP, record_key BINARY, payload BINARY"
