"""Reference SQL for the topic queries."""

from tastewire.plans.inputs_sql import (
    DECODED_CTE,
    EVENT_TIME,
    EVENTS_CTE,
    IS_COMPLETE,
    TIMESTAMPED_EVENTS_CTE,
    TOPIC_EVENTS_CTE,
)

DECODED_RECORDS = f"""
WITH {DECODED_CTE}
SELECT partition_no, record_offset, user_id, item_id, rating, sent_at, {IS_COMPLETE} AS is_complete FROM decoded"""

COMPLETE_EVENTS = f"WITH {EVENTS_CTE} SELECT * EXCLUDE (batch_start) FROM events"

EVENT_TIMES = f"""
WITH {TIMESTAMPED_EVENTS_CTE}
SELECT user_id, item_id, rating, event_time, arrived_at, arrived_at > event_time + INTERVAL 10 SECOND AS is_late
FROM timed"""

ARCHIVE_SUMMARY = f"""
WITH {DECODED_CTE}
SELECT arrived_at::DATE AS arrival_date, partition_no,
       CASE WHEN NOT {IS_COMPLETE} THEN 'rejected'
            WHEN ({EVENT_TIME}) IS NULL THEN 'bad_time' ELSE 'stored' END AS verdict,
       count(*) AS record_count, min(record_offset) AS first_offset, max(record_offset) AS last_offset
FROM decoded GROUP BY ALL"""

CURRENT_RATINGS = f"""
WITH {TIMESTAMPED_EVENTS_CTE}
SELECT user_id, item_id, rating, event_time FROM timed WHERE rating BETWEEN 0.5 AND 5
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY event_time DESC, arrived_at DESC, rating DESC) = 1"""

PARTITION_BALANCE = f"""
WITH {TOPIC_EVENTS_CTE},
loads AS (
    SELECT partition_no, user_id, count(*) AS n, count(*) OVER (PARTITION BY user_id) AS partitions
    FROM events GROUP BY partition_no, user_id),
senders AS (
    SELECT partition_no, count(*) AS users, count(*) FILTER (partitions > 1) AS split,
           first(user_id ORDER BY n DESC, user_id) AS top_user_id, max(n) AS most
    FROM loads GROUP BY ALL),
records AS (SELECT partition_no, count(*) AS record_count FROM topic_records GROUP BY ALL)
SELECT partition_no, record_count, record_count / (SELECT count(*) FROM topic_records) AS record_share,
       coalesce(users, 0) AS user_count, coalesce(split, 0) AS split_users, top_user_id,
       coalesce(most, 0) AS top_user_events
FROM records LEFT JOIN senders USING (partition_no)"""
