"""Reference SQL for the trend queries."""

from tastewire.plans.inputs_sql import (
    EVENTS_CTE,
    HISTORY_CTE,
    ITEM_STATS_CTE,
    TIMESTAMPED_EVENTS_CTE,
    TOPIC_EVENTS_CTE,
    VALID_EVENTS_CTE,
    sliding_windows_cte,
)

_ITEM_WINDOWS_SELECT = """
SELECT window_start, window_end, item_id, count(*) AS interaction_count, avg(rating) AS avg_rating,
       count(*) * avg(rating) AS trending_score
FROM spread GROUP BY ALL"""

BATCH_ITEM_STATS = (
    f"WITH {EVENTS_CTE}, {ITEM_STATS_CTE} SELECT * EXCLUDE (rank_no) FROM item_stats"
)

OVERALL_ITEM_STATS = f"""
WITH {EVENTS_CTE}
SELECT item_id, count(*) AS interaction_count, avg(rating) AS avg_rating, sum(rating) AS trending_score
FROM events GROUP BY ALL"""

BATCH_USER_ACTIVITY = f"WITH {EVENTS_CTE} SELECT batch_start, user_id, count(*) AS activity_count FROM events GROUP BY ALL"

BATCH_ACTIVE_USERS = (
    f"WITH {EVENTS_CTE} SELECT DISTINCT batch_start, user_id FROM events"
)

BATCH_TOP_TRENDING = f"""
WITH {EVENTS_CTE}, {ITEM_STATS_CTE}
SELECT batch_start, rank_no, item_id, interaction_count, avg_rating, trending_score
FROM item_stats WHERE rank_no <= 5"""

TOP_BY_VOTES = f"""
WITH {EVENTS_CTE}, {ITEM_STATS_CTE},
votes AS (
    SELECT * FROM events
    QUALIFY row_number() OVER (PARTITION BY batch_start, user_id, item_id ORDER BY arrived_at DESC, rating DESC) = 1),
fair AS (
    SELECT batch_start, item_id, count(*) AS voter_count, sum(rating) AS fair_score,
           row_number() OVER (PARTITION BY batch_start ORDER BY round(sum(rating), 6) DESC, item_id)::INT AS rank_no
    FROM votes GROUP BY batch_start, item_id)
SELECT batch_start, fair.rank_no, item_id, voter_count, fair_score, trending_score AS raw_score,
       item_stats.rank_no AS raw_rank
FROM fair JOIN item_stats USING (batch_start, item_id) WHERE fair.rank_no <= 5"""

EVENT_TIME_ITEM_WINDOWS = f"WITH {TIMESTAMPED_EVENTS_CTE}, {sliding_windows_cte('timed', 'event_time')} {_ITEM_WINDOWS_SELECT}"

ARRIVAL_ITEM_WINDOWS = f"WITH {EVENTS_CTE}, {sliding_windows_cte('events', 'arrived_at')} {_ITEM_WINDOWS_SELECT}"

TOPIC_ITEM_WINDOWS = f"WITH {TOPIC_EVENTS_CTE}, {sliding_windows_cte('events', 'arrived_at')} {_ITEM_WINDOWS_SELECT}"

EVENT_TIME_USER_WINDOWS = f"""
WITH {TIMESTAMPED_EVENTS_CTE}, {sliding_windows_cte("timed", "event_time")}
SELECT window_start, window_end, user_id, count(*) AS interactions_count, avg(rating) AS avg_rating
FROM spread GROUP BY ALL"""

RANK_CHANGES = f"""
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY window_start ORDER BY round(trending_score, 6) DESC, item_id)::INT AS rank_no
    FROM ({ARRIVAL_ITEM_WINDOWS}))
SELECT r.window_start, r.rank_no, r.item_id, r.trending_score, p.rank_no AS previous_rank,
       p.rank_no IS NULL OR p.rank_no > 10 AS is_new
FROM ranked r LEFT JOIN ranked p ON p.item_id = r.item_id AND p.window_start = r.window_start - INTERVAL 10 SECOND
WHERE r.rank_no <= 10"""

TOPIC_WINDOWS = f"""
WITH {TOPIC_EVENTS_CTE}, {sliding_windows_cte("events", "arrived_at")}
SELECT 'item' AS side, item_id AS entity_id, window_start, window_end, count(*) AS event_count,
       avg(rating) AS avg_rating, count(*) * avg(rating) AS trending_score, avg(rating) > 4.5 AS high_rated
FROM spread GROUP BY ALL
UNION ALL
SELECT 'user', user_id, window_start, window_end, count(*), avg(rating), NULL, NULL FROM spread GROUP BY ALL"""

WINDOWS_WITHOUT_LATE_EVENTS = f"""
WITH {TIMESTAMPED_EVENTS_CTE}, {sliding_windows_cte("timed", "event_time")},
batches AS (SELECT batch_start, max(event_time) AS latest FROM timed GROUP BY ALL),
marks AS (
    SELECT batch_start,
           (SELECT max(latest) FROM batches e WHERE e.batch_start < b.batch_start) - INTERVAL 10 SECOND AS watermark
    FROM batches b)
SELECT window_start, window_end, item_id, count(*) AS interaction_count, avg(rating) AS avg_rating
FROM spread JOIN marks USING (batch_start) WHERE watermark IS NULL OR window_end > watermark GROUP BY ALL"""

EVENTS_BY_LATENESS = f"""
WITH {TIMESTAMPED_EVENTS_CTE},
batches AS (SELECT batch_start, max(event_time) AS latest FROM timed GROUP BY ALL),
marks AS (
    SELECT batch_start, unnest([0, 10, 30, 60, 300, 3600]) AS lateness_s,
           (SELECT max(latest) FROM batches e WHERE e.batch_start < b.batch_start) AS clock
    FROM batches b),
judged AS (
    SELECT lateness_s, time_bucket(INTERVAL 10 SECOND, event_time) AS pane, clock - to_seconds(lateness_s) AS mark,
           len([s FOR s IN [10, 20, 30] IF mark IS NULL OR pane + to_seconds(s) > mark]) AS open_windows
    FROM timed JOIN marks USING (batch_start))
SELECT lateness_s, count(*) FILTER (open_windows = 3) AS whole_events,
       count(*) FILTER (open_windows IN (1, 2)) AS partial_events, count(*) FILTER (open_windows = 0) AS lost_events
FROM judged GROUP BY ALL"""

DECAYED_SCORES = f"""
WITH {EVENTS_CTE},
aged AS (SELECT *, (max(epoch_us(arrived_at)) OVER () - epoch_us(arrived_at)) / 1e6 AS age FROM events)
SELECT item_id, count(*) AS interaction_count, sum(rating) AS trending_score,
       sum(rating * pow(0.5, age / 600)) AS decayed_score
FROM aged GROUP BY ALL"""

RECEPTION_SHIFTS = f"""
WITH {VALID_EVENTS_CTE}, {HISTORY_CTE}
SELECT item_id, count(*) FILTER (is_live) AS live_count, avg(rating) FILTER (is_live) AS live_avg,
       count(*) FILTER (NOT is_live) AS history_count, avg(rating) FILTER (NOT is_live) AS history_avg,
       avg(rating) AS overall_avg, live_avg - history_avg AS rating_shift
FROM (SELECT item_id, rating, true AS is_live FROM live UNION ALL SELECT item_id, rating, false FROM history)
GROUP BY item_id HAVING live_count > 0"""

USER_SESSIONS = f"""
WITH {EVENTS_CTE},
moments AS (
    SELECT *,
           arrived_at > lag(arrived_at) OVER (PARTITION BY user_id ORDER BY arrived_at) + INTERVAL 60 SECOND AS resumes
    FROM (SELECT DISTINCT user_id, arrived_at FROM events)),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY arrived_at) AS session_no FROM moments)
SELECT user_id, min(arrived_at) AS session_start, max(arrived_at) AS session_end, count(*) AS event_count,
       count(DISTINCT item_id) AS item_count, avg(rating) AS avg_rating
FROM events JOIN numbered USING (user_id, arrived_at) GROUP BY user_id, session_no"""
