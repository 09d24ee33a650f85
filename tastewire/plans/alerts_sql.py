"""Reference SQL for the alert queries."""

from tastewire.plans.inputs_sql import EVENTS_CTE, TOPIC_EVENTS_CTE, sliding_windows_cte
from tastewire.plans.trends_sql import (
    ARRIVAL_ITEM_WINDOWS,
    BATCH_ITEM_STATS,
    BATCH_TOP_TRENDING,
    BATCH_USER_ACTIVITY,
)

_RULE_METRICS_CTE = """measures AS (
    SELECT batch_start, 'TRENDING_ITEM' AS alert_type, item_id::TEXT AS subject, count(*) AS n,
           avg(rating) AS measure, 4.5 AS usual_threshold
    FROM events GROUP BY ALL
    UNION ALL
    SELECT batch_start, 'USER_SPIKE', user_id::TEXT, count(*), count(*), 10 FROM events GROUP BY batch_start, user_id
    UNION ALL
    SELECT batch_start, 'RATING_MANIPULATION', user_id || ':' || item_id, count(*), count(*), 1
    FROM events GROUP BY batch_start, user_id, item_id)"""

_ALERT_RECORDS_SELECT = """
SELECT strftime(batch_start + INTERVAL 10 SECOND, '%Y-%m-%d %H:%M:%S') AS stamp, alert_type, message FROM (
    SELECT batch_start, 'TRENDING_ITEM' AS alert_type,
           'Item ' || item_id || ' is trending with avg rating '
               || floor((200 * sum(rating) + count(*)) / (2 * count(*))) / 100
               || ' and ' || count(*) || ' interactions' AS message
    FROM events GROUP BY batch_start, item_id HAVING avg(rating) > 4.5
    UNION ALL
    SELECT batch_start, 'USER_SPIKE',
           'User ' || user_id || ' has unusually high activity with ' || count(*) || ' interactions'
    FROM events GROUP BY batch_start, user_id HAVING count(*) > 10
    UNION ALL
    SELECT batch_start, 'RATING_MANIPULATION',
           'User ' || user_id || ' rated item ' || item_id || ' multiple times (' || count(*) || ' times)'
    FROM events GROUP BY batch_start, user_id, item_id HAVING count(*) > 1)"""

HIGH_RATED_ITEMS = f"""
SELECT batch_start, item_id, avg_rating, interaction_count FROM ({BATCH_ITEM_STATS}) WHERE avg_rating > 4.5"""

USER_SPIKES = f"SELECT * FROM ({BATCH_USER_ACTIVITY}) WHERE activity_count > 10"

REPEATS_PER_BATCH = f"""
WITH {EVENTS_CTE}
SELECT batch_start, user_id, item_id, count(*) AS rating_count FROM events GROUP BY ALL HAVING count(*) > 1"""

REPEAT_CAUSES = f"""
WITH {EVENTS_CTE}
SELECT batch_start, user_id, item_id, count(*) AS rating_count, count(DISTINCT (rating, sent_at)) AS distinct_events,
       CASE WHEN count(DISTINCT rating) > 1 THEN 'changed'
            WHEN count(DISTINCT sent_at) > 1 THEN 'repeated' ELSE 'resent' END AS cause
FROM events GROUP BY batch_start, user_id, item_id HAVING count(*) > 1"""

HIGH_RATED_TOP_ITEMS = f"SELECT * FROM ({BATCH_TOP_TRENDING}) WHERE avg_rating > 4.5"

HIGH_RATED_WINDOWS = f"SELECT * FROM ({ARRIVAL_ITEM_WINDOWS}) WHERE avg_rating > 4.5"

STORED_EVENT_ALERTS = f"WITH {EVENTS_CTE} {_ALERT_RECORDS_SELECT}"

TOPIC_ALERTS = f"WITH {TOPIC_EVENTS_CTE} {_ALERT_RECORDS_SELECT}"

USER_SPIKE_WINDOWS = f"""
WITH {EVENTS_CTE},
thirds AS (SELECT batch_start, user_id, count(*) AS n FROM events GROUP BY ALL), {sliding_windows_cte("thirds", "batch_start")}
SELECT window_start, window_end, user_id, sum(n)::BIGINT AS interactions_count, max(n) <= 10 AS missed_by_batches
FROM spread GROUP BY ALL HAVING sum(n) > 10"""

REPEATS_IN_STREAM = f"""
WITH {EVENTS_CTE}
SELECT user_id, item_id, count(*) AS rating_count, min(arrived_at) AS first_at,
       list_sort(list(arrived_at))[2] AS flagged_at, max(arrived_at) AS last_at,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM events GROUP BY ALL HAVING count(*) > 1"""

ALERT_EPISODES = f"""
WITH {EVENTS_CTE}, {_RULE_METRICS_CTE},
fired AS (
    SELECT *, lag(batch_start) OVER (PARTITION BY alert_type, subject ORDER BY batch_start)
              < batch_start - INTERVAL 10 SECOND AS resumes
    FROM measures WHERE measure > usual_threshold),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY alert_type, subject ORDER BY batch_start) AS episode
    FROM fired)
SELECT alert_type, subject, min(batch_start) AS episode_start, max(batch_start) + INTERVAL 10 SECOND AS episode_end,
       count(*) AS batch_count, sum(n)::BIGINT AS event_count
FROM numbered GROUP BY alert_type, subject, episode"""

THRESHOLD_SWEEP = f"""
WITH {EVENTS_CTE}, {_RULE_METRICS_CTE},
settings AS (
    SELECT 'TRENDING_ITEM' AS alert_type, unnest([4, 4.5, 4.75])::DOUBLE AS threshold
    UNION ALL SELECT 'USER_SPIKE', unnest([5, 10, 20])
    UNION ALL SELECT 'RATING_MANIPULATION', unnest([1, 2, 3]))
SELECT s.alert_type, threshold, count(subject) AS alert_count, count(DISTINCT subject) AS subject_count,
       count(DISTINCT batch_start) AS batch_count
FROM settings s LEFT JOIN measures m ON m.alert_type = s.alert_type AND measure > threshold GROUP BY ALL"""

MANIPULATION_RINGS = f"""
WITH RECURSIVE pushes AS ({REPEATS_PER_BATCH}),
links AS (
    SELECT a.user_id, b.user_id AS other FROM pushes a JOIN pushes b USING (batch_start, item_id)
    WHERE a.user_id <> b.user_id GROUP BY ALL HAVING count(DISTINCT item_id) >= 2),
reach(user_id, other) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other)
SELECT user_id, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL"""

ALERT_TRANSITIONS = f"""
WITH {TOPIC_EVENTS_CTE},
subjects AS (
    SELECT *, unnest(['TRENDING_ITEM', 'USER_SPIKE', 'RATING_MANIPULATION']) AS alert_type,
           unnest([item_id::TEXT, user_id::TEXT, user_id || ':' || item_id]) AS subject
    FROM events),
judged AS (
    SELECT *, count(*) OVER so_far AS event_count,
           CASE alert_type WHEN 'TRENDING_ITEM' THEN avg(rating) OVER so_far > 4.5
                           WHEN 'USER_SPIKE' THEN event_count > 10 ELSE event_count > 1 END AS holds
    FROM subjects
    WINDOW so_far AS (PARTITION BY batch_start, alert_type, subject ORDER BY arrived_at, partition_no, record_offset))
SELECT partition_no, record_offset, alert_type, batch_start, arrived_at, subject,
       if(holds, 'raised', 'withdrawn') AS action, event_count
FROM judged
QUALIFY holds <> lag(holds, 1, false) OVER (PARTITION BY batch_start, alert_type, subject ORDER BY event_count)"""
