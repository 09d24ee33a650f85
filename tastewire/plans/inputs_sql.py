"""CTEs and SQL expressions that clean the standard tables, shared by the other reference SQL modules."""

_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'"
EVENT_TIME = f"""CASE WHEN regexp_full_match(sent_at, {_TIMESTAMP_PATTERN}) AND sent_at NOT LIKE '0000%'
    THEN try_strptime(sent_at, '%Y-%m-%d %H:%M:%S') END"""
IS_COMPLETE = """coalesce(
    user_id IS NOT NULL AND item_id IS NOT NULL AND sent_at IS NOT NULL AND NOT isnan(rating), false)"""
BATCH_START = "time_bucket(INTERVAL 10 SECOND, arrived_at)"
DOT_PRODUCT = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"


def json_integer(field: str) -> str:
    path = f"'$.{field}'"
    return f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> {path} AS BIGINT) END"


def json_number(field: str) -> str:
    path = f"'$.{field}'"
    return f"CASE WHEN json_type(j, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j ->> {path})::DOUBLE END"


def sliding_windows_cte(table_name: str, time_col: str) -> str:
    """Build the ``spread`` CTE, which expands each row of ``table_name`` into its three sliding windows."""
    return f"""spread AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, {time_col}) - back * INTERVAL 10 SECOND AS window_start,
           window_start + INTERVAL 30 SECOND AS window_end
    FROM (SELECT *, unnest([0, 1, 2]) AS back FROM {table_name}))"""


EVENTS_CTE = f"""events AS (
    SELECT *, {BATCH_START} AS batch_start
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM interactions)
    WHERE {IS_COMPLETE})"""

VALID_EVENTS_CTE = (
    f"{EVENTS_CTE}, live AS (SELECT * FROM events WHERE rating BETWEEN 0.5 AND 5)"
)

TIMESTAMPED_EVENTS_CTE = f"{EVENTS_CTE}, timed AS (SELECT *, {EVENT_TIME} AS event_time FROM events WHERE event_time IS NOT NULL)"

DECODED_CTE = f"""decoded AS (
    SELECT partition_no, record_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
           {json_integer("user_id")} AS user_id, {json_integer("item_id")} AS item_id,
           coalesce({json_number("rating")},
                    CASE WHEN (j ->> '$.rating') = 'NaN' THEN 'NaN'::DOUBLE END)::FLOAT AS rating,
           j ->> '$.timestamp' AS sent_at
    FROM (SELECT *, try(decode(payload)) AS text, {json_object("text")} AS j FROM topic_records))"""

TOPIC_EVENTS_CTE = f"{DECODED_CTE}, events AS (SELECT *, {BATCH_START} AS batch_start FROM decoded WHERE {IS_COMPLETE})"

HISTORY_CTE = """history AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5)"""

ITEM_STATS_CTE = """item_stats AS (
    SELECT *,
           row_number() OVER (PARTITION BY batch_start ORDER BY round(trending_score, 6) DESC, item_id)::INT AS rank_no
    FROM (SELECT batch_start, item_id, count(*) AS interaction_count, avg(rating) AS avg_rating,
                 count(*) * avg(rating) AS trending_score
          FROM events GROUP BY ALL))"""

RECOMMENDATIONS_CTE = f"""lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank_no,
           item_id, score
    FROM (SELECT user_id, item_id, {DOT_PRODUCT} AS score FROM user_factors u, item_factors i
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) <= 5))"""
