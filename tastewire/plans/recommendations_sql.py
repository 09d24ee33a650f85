"""Brute-force reference SQL for the exact recommendation queries."""

from tastewire.plans.inputs_sql import (
    DOT_PRODUCT,
    EVENTS_CTE,
    HISTORY_CTE,
    ITEM_STATS_CTE,
    RECOMMENDATIONS_CTE,
    TOPIC_EVENTS_CTE,
    VALID_EVENTS_CTE,
)

_ACTIVE_USERS_CTE = "visits AS (SELECT DISTINCT batch_start, user_id FROM events)"

TOP_ITEMS_PER_USER = f"WITH {RECOMMENDATIONS_CTE} SELECT * FROM lists"

TOP_UNSEEN_ITEMS_PER_USER = f"""
WITH seen AS (SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM interactions)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS rank_no, item_id, score
FROM (SELECT user_id, item_id, {DOT_PRODUCT} AS score FROM user_factors u, item_factors i)
ANTI JOIN seen USING (user_id, item_id)
QUALIFY rank_no <= 5"""

TOP_USERS_PER_ITEM = f"""
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, user_id)::INT AS rank_no, user_id, score
FROM (SELECT user_id, item_id, {DOT_PRODUCT} AS score FROM user_factors u, item_factors i) QUALIFY rank_no <= 5"""

SIMILAR_ITEMS = f"""
WITH sized AS (
    SELECT *, sqrt(list_dot_product(features::DOUBLE[], features::DOUBLE[])) AS norm FROM item_factors WHERE norm > 0)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY round(similarity, 9) DESC, similar_item_id)::INT AS rank_no,
       similar_item_id, similarity
FROM (SELECT u.item_id, i.item_id AS similar_item_id, {DOT_PRODUCT} / (u.norm * i.norm) AS similarity
      FROM sized u JOIN sized i ON u.item_id <> i.item_id)
QUALIFY rank_no <= 5"""

CORATED_ITEMS = f"""
WITH {HISTORY_CTE},
raters AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM (SELECT DISTINCT user_id, item_id FROM history)),
shared AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_users,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.n, b.n HAVING count(*) >= 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id)::INT AS rank_no,
       other_item_id, shared_users, similarity
FROM shared QUALIFY rank_no <= 5"""

RANKING_QUALITY = f"""
WITH {VALID_EVENTS_CTE}, {RECOMMENDATIONS_CTE},
likes AS (SELECT DISTINCT user_id, item_id FROM live SEMI JOIN user_factors USING (user_id) WHERE rating >= 4),
judged AS (
    SELECT user_id, count(*) AS liked, count(rank_no) AS hits, coalesce(sum(1 / log2(rank_no + 1)), 0) AS gain
    FROM likes LEFT JOIN lists USING (user_id, item_id) GROUP BY ALL)
SELECT count(*) AS user_count, avg((hits > 0)::INT) AS hit_rate, avg(hits / 5) AS precision_at_5,
       avg(hits / liked) AS recall_at_5,
       avg(gain / list_sum([1 / log2(r + 1) FOR r IN generate_series(1, least(5, liked))])) AS ndcg_at_5
FROM judged"""

EXPOSURE = f"""
WITH {HISTORY_CTE}, {RECOMMENDATIONS_CTE}
SELECT item_id, count(user_id) AS listed_users, count(*) FILTER (rank_no = 1) AS first_users,
       count(user_id) / (SELECT greatest(1, count(*)) FROM user_factors) AS listed_share,
       (SELECT count(*) FROM history h WHERE h.item_id = f.item_id) AS rating_count
FROM item_factors f LEFT JOIN lists USING (item_id) GROUP BY item_id"""

RECOMMENDATIONS_PER_TOPIC_BATCH = f"""
WITH {TOPIC_EVENTS_CTE}, {_ACTIVE_USERS_CTE}, {RECOMMENDATIONS_CTE}
SELECT batch_start, user_id, rank_no, item_id, score FROM visits JOIN lists USING (user_id)"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
WITH {EVENTS_CTE}, {_ACTIVE_USERS_CTE}, {RECOMMENDATIONS_CTE}, {ITEM_STATS_CTE}
SELECT batch_start, user_id, rank_no, item_id, score, 'model' AS origin FROM visits JOIN lists USING (user_id)
UNION ALL
SELECT batch_start, user_id, rank_no, item_id, trending_score, 'trending'
FROM visits ANTI JOIN user_factors USING (user_id) JOIN item_stats USING (batch_start) WHERE rank_no <= 5"""

TRENDING_RECOMMENDATIONS = f"""
WITH {EVENTS_CTE}, {_ACTIVE_USERS_CTE}, {ITEM_STATS_CTE},
offers AS (
    SELECT batch_start, user_id, item_id, {DOT_PRODUCT} AS score
    FROM visits JOIN item_stats USING (batch_start)
    JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)
    WHERE rank_no <= 20)
SELECT batch_start, user_id,
       row_number() OVER (PARTITION BY batch_start, user_id ORDER BY score DESC, item_id)::INT AS rank_no,
       item_id, score
FROM offers QUALIFY rank_no <= 5"""

FOLLOW_UPS = f"""
WITH {EVENTS_CTE}, {_ACTIVE_USERS_CTE}, {RECOMMENDATIONS_CTE},
served AS (
    SELECT v.batch_start, v.user_id, EXISTS (
        SELECT 1 FROM events e
        WHERE e.user_id = v.user_id AND e.item_id = l.item_id AND e.arrived_at >= v.batch_start + INTERVAL 10 SECOND
          AND e.arrived_at < v.batch_start + INTERVAL 610 SECOND) AS followed
    FROM visits v SEMI JOIN user_factors USING (user_id) LEFT JOIN lists l ON l.user_id = v.user_id)
SELECT batch_start, count(DISTINCT user_id) AS served_users,
       count(DISTINCT user_id) FILTER (followed) AS followed_users,
       count(*) FILTER (followed) AS followed_items
FROM served GROUP BY ALL"""
