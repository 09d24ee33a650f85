"""Reference SQL for the report queries."""

from tastewire.plans.alerts_sql import TOPIC_ALERTS
from tastewire.plans.inputs_sql import (
    EVENT_TIME,
    json_integer,
    json_number,
    json_object,
)
from tastewire.plans.trends_sql import TOPIC_WINDOWS


def _window_rows_sql(table: str, key_col: str, count_col: str) -> str:
    start, end = (
        f"make_timestamp(epoch_us(try_cast(j ->> '$.window.{bound}' AS TIMESTAMPTZ)))"
        for bound in ("start", "end")
    )
    return f"""
    SELECT line_id, {start} AS window_start, {end} AS window_end, {json_integer(key_col)} AS {key_col},
           {json_integer(count_col)} AS {count_col}, {json_number("avg_rating")} AS avg_rating,
           {json_number("trending_score")} AS stored_score
    FROM (SELECT line_id, {json_object("line")} AS j FROM {table} WHERE file_name LIKE '%.json')
    WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND {key_col} IS NOT NULL"""


def _round_half_up(expr: str) -> str:
    return f"round(({expr})::DECIMAL(30, 12), 2)::DOUBLE"


def _summary_metrics_sql(items_table: str, users_table: str) -> str:
    return f"""
    SELECT coalesce(sum(interaction_count), 0)::BIGINT AS total_interactions, count(DISTINCT item_id) AS total_items,
           (SELECT count(DISTINCT user_id) FROM {users_table}) AS total_users,
           coalesce({_round_half_up("favg(avg_rating)")}, 0) AS avg_rating
    FROM {items_table}"""


_ITEMS_CTE = f"""items AS (
    SELECT *, coalesce(stored_score, coalesce(interaction_count, 1) * coalesce(avg_rating, 0)) AS trending_score
    FROM ({_window_rows_sql("trend_lines", "item_id", "interaction_count")}))"""
_USERS_CTE = (
    f"users AS ({_window_rows_sql('activity_lines', 'user_id', 'interactions_count')})"
)
_RECENT_ITEMS_CTE = "recent_items AS (SELECT * FROM items QUALIFY dense_rank() OVER (ORDER BY window_end DESC) <= 10)"
_RECENT_USERS_CTE = "recent_users AS (SELECT * FROM users QUALIFY dense_rank() OVER (ORDER BY window_end DESC) <= 10)"
_ITEM_RANK = """row_number() OVER (
    ORDER BY round(trending_score, 6) DESC, item_id, window_start, avg_rating DESC NULLS LAST)::INT"""
_LOG_ENTRIES_CTE = f"""entries AS (
    SELECT line_id, j ->> '$.timestamp' AS stamp, j ->> '$.alert_type' AS alert_type, j ->> '$.message' AS message
    FROM (SELECT line_id, {json_object("line")} AS j FROM alert_lines) WHERE j IS NOT NULL)"""

RECENT_WINDOWS = f"""
WITH {_ITEMS_CTE}, {_USERS_CTE}, {_RECENT_ITEMS_CTE}, {_RECENT_USERS_CTE}
SELECT 'item' AS side, item_id AS entity_id, window_start, window_end, interaction_count AS event_count, avg_rating,
       stored_score AS trending_score
FROM recent_items
UNION ALL
SELECT 'user', user_id, window_start, window_end, interactions_count, avg_rating, NULL FROM recent_users"""

BACKFILLED_SCORES = f"""
WITH {_ITEMS_CTE}
SELECT window_start, window_end, item_id, interaction_count, avg_rating, trending_score,
       stored_score IS NULL AS is_derived
FROM items"""

SUMMARY_METRICS = (
    f"WITH {_ITEMS_CTE}, {_USERS_CTE} {_summary_metrics_sql('items', 'users')}"
)

TOP_ITEM_WINDOWS = f"""
WITH {_ITEMS_CTE}
SELECT {_ITEM_RANK} AS rank_no, item_id, window_start, avg_rating, trending_score FROM items QUALIFY rank_no <= 10"""

POPULAR_ITEMS = f"""
WITH {_ITEMS_CTE}, {_RECENT_ITEMS_CTE}
SELECT rank_no, item_id, {_round_half_up("avg_rating")} AS avg_rating, {_round_half_up("trending_score")} AS trending_score
FROM (SELECT *, {_ITEM_RANK} AS rank_no FROM recent_items) WHERE rank_no <= 5"""

TOP_USER_WINDOWS = f"""
WITH {_USERS_CTE}
SELECT row_number() OVER (
           ORDER BY interactions_count DESC, user_id, window_start, avg_rating DESC NULLS LAST)::INT AS rank_no,
       user_id, window_start, interactions_count, avg_rating
FROM users WHERE interactions_count IS NOT NULL QUALIFY rank_no <= 10"""

COMPACTED_USER_WINDOWS = f"""
WITH {_USERS_CTE}
SELECT window_start, window_end, user_id, window_end::DATE AS end_date, interactions_count, avg_rating,
       count(*) OVER same AS copies
FROM users WINDOW same AS (PARTITION BY window_start, window_end, user_id) QUALIFY line_id = max(line_id) OVER same"""

LOG_ENTRIES = f"WITH {_LOG_ENTRIES_CTE} SELECT stamp, alert_type, message FROM entries"

LATEST_ALERTS = f"""
WITH {_LOG_ENTRIES_CTE}
SELECT row_number() OVER (ORDER BY line_id DESC)::INT AS rank_no, coalesce(stamp, '') AS stamp,
       coalesce(alert_type, '') AS alert_type, coalesce(message, '') AS message
FROM entries QUALIFY rank_no <= 20"""

ALERT_COUNTS_BY_SUBJECT = rf"""
WITH {_LOG_ENTRIES_CTE},
typed AS (
    SELECT stamp, regexp_extract_all(message, '\d+') AS numbers, CASE
        WHEN regexp_full_match(message, 'Item \d+ is trending with avg rating -?\d+(\.\d+)? and \d+ interactions')
            THEN 'TRENDING_ITEM'
        WHEN regexp_full_match(message, 'User \d+ has unusually high activity with \d+ interactions') THEN 'USER_SPIKE'
        WHEN regexp_full_match(message, 'User \d+ rated item \d+ multiple times \(\d+ times\)')
            THEN 'RATING_MANIPULATION' END AS alert_type
    FROM entries)
SELECT alert_type,
       numbers[1] || CASE WHEN alert_type = 'RATING_MANIPULATION' THEN ':' || numbers[2] ELSE '' END AS subject,
       count(*) AS alert_count, max(try_cast(numbers[-1] AS BIGINT)) AS peak_events,
       min(stamp) AS first_stamp, max(stamp) AS last_stamp
FROM typed WHERE alert_type IS NOT NULL GROUP BY ALL"""

DASHBOARD_PANELS = f"""
WITH {_ITEMS_CTE}, {_USERS_CTE}, {_RECENT_ITEMS_CTE}, {_RECENT_USERS_CTE},
chart AS (SELECT *, {_ITEM_RANK} AS rank_no FROM recent_items)
SELECT 'trending' AS panel, rank_no, item_id::TEXT AS label, trending_score AS amount FROM chart WHERE rank_no <= 10
UNION ALL
SELECT 'recommendations', rank_no, item_id::TEXT, {_round_half_up("trending_score")} FROM chart WHERE rank_no <= 5
UNION ALL
SELECT 'activity', row_number() OVER (ORDER BY interactions_count DESC, user_id)::INT AS rank_no, user_id::TEXT,
       interactions_count
FROM recent_users WHERE interactions_count IS NOT NULL QUALIFY rank_no <= 10
UNION ALL
SELECT 'alerts', rank_no, message, NULL FROM ({LATEST_ALERTS})
UNION ALL
SELECT 'metrics', unnest([1, 2, 3, 4]), unnest(['total_interactions', 'total_items', 'total_users', 'avg_rating']),
       unnest([total_interactions, total_items, total_users, avg_rating])
FROM ({_summary_metrics_sql("recent_items", "recent_users")})"""

TOPIC_SUMMARY_METRICS = f"""
WITH windows AS ({TOPIC_WINDOWS}),
items AS (SELECT *, entity_id AS item_id, event_count AS interaction_count FROM windows WHERE side = 'item'),
users AS (SELECT *, entity_id AS user_id FROM windows WHERE side = 'user'), {_RECENT_ITEMS_CTE}, {_RECENT_USERS_CTE}
SELECT *, (SELECT count(*) FROM ({TOPIC_ALERTS})) AS alert_count FROM ({_summary_metrics_sql("recent_items", "recent_users")})"""

HISTORICAL_PANELS = f"""
WITH {_ITEMS_CTE}, {_USERS_CTE}, {_LOG_ENTRIES_CTE},
charted AS (
    SELECT 'trending' AS panel, window_end, line_id, item_id AS entity_id, trending_score AS amount, avg_rating
    FROM items
    UNION ALL
    SELECT 'activity', window_end, line_id, user_id, interactions_count, avg_rating FROM users),
moments AS (SELECT DISTINCT window_end AS shown_at FROM charted),
seen AS (
    FROM moments JOIN (SELECT DISTINCT panel, window_end FROM charted) ON window_end <= shown_at
    QUALIFY row_number() OVER (PARTITION BY shown_at, panel ORDER BY window_end DESC) <= 10),
stamped AS (SELECT *, {EVENT_TIME} AS stamped_at FROM (SELECT *, stamp AS sent_at FROM entries))
SELECT shown_at, panel,
       row_number() OVER (
           PARTITION BY shown_at, panel ORDER BY round(amount, 6) DESC, entity_id, line_id DESC)::INT AS rank_no,
       entity_id, amount, avg_rating, NULL::TEXT AS stamp, NULL::TEXT AS alert_type, NULL::TEXT AS message
FROM seen JOIN charted USING (panel, window_end) WHERE amount IS NOT NULL QUALIFY rank_no <= 10
UNION ALL
SELECT shown_at, 'alerts', row_number() OVER (PARTITION BY shown_at ORDER BY line_id DESC)::INT AS rank_no,
       NULL, NULL, NULL, stamp, alert_type, message
FROM moments JOIN stamped ON stamped_at <= shown_at QUALIFY rank_no <= 20"""

HOURLY_ITEM_RANKINGS = f"""
WITH {_ITEMS_CTE},
kept AS (
    FROM items WHERE interaction_count > 0 AND avg_rating IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id, window_start, window_end)),
hours AS (
    SELECT date_trunc('hour', window_start) AS hour_start, item_id, count(*) AS window_count,
           sum(interaction_count) / 3 AS events, sum(interaction_count * avg_rating) / sum(interaction_count) AS mean
    FROM kept GROUP BY ALL)
SELECT hour_start, item_id,
       row_number() OVER (PARTITION BY hour_start ORDER BY round(events * mean, 6) DESC, item_id)::INT AS rank_no,
       window_count, events AS event_count, mean AS avg_rating, events * mean AS trending_score
FROM hours"""
