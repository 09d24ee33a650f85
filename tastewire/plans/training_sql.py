"""Reference SQL for the deterministic training queries."""

from tastewire.plans.inputs_sql import DOT_PRODUCT, HISTORY_CTE, VALID_EVENTS_CTE

_FACTOR_JOINS = (
    "LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id)"
)


def _offsets(side: str, iteration: int, fixed_side: str, fixed_iteration: int) -> str:
    return f"""{side}s_{iteration} AS (
    SELECT {side}_id, count(*) AS n, sum(residual - shift) / (count(*) + 10) AS shift
    FROM centred JOIN {fixed_side}s_{fixed_iteration} USING ({fixed_side}_id) GROUP BY {side}_id)"""


PREDICTIONS = f"""
WITH {HISTORY_CTE}
SELECT user_id, item_id, rating, rated_at, {DOT_PRODUCT} AS prediction
FROM history JOIN user_factors u USING (user_id) JOIN item_factors i USING (item_id)"""

MODEL_ERROR = f"""
WITH {HISTORY_CTE}
SELECT count(miss) AS scored_rows, count(*) - count(miss) AS cold_rows, sqrt(avg(miss * miss)) AS rmse,
       rmse <= 1.5 AS acceptable
FROM (SELECT {DOT_PRODUCT} - rating AS miss FROM history {_FACTOR_JOINS})"""

ERROR_PER_MINUTE = f"""
WITH {VALID_EVENTS_CTE}
SELECT minute_start, count(*) AS event_count, count(*) FILTER (cold_user) AS cold_user_events,
       count(*) FILTER (cold_item) AS cold_item_events, count(miss) AS scored_events,
       sqrt(avg(miss * miss)) AS rmse, rmse > 1.5 AS above_gate
FROM (SELECT time_bucket(INTERVAL 1 MINUTE, arrived_at) AS minute_start, u.features IS NULL AS cold_user,
             i.features IS NULL AS cold_item, {DOT_PRODUCT} - rating AS miss
      FROM live {_FACTOR_JOINS})
GROUP BY minute_start"""

_BIAS_ITERATION_CTES = ", ".join(
    f"{_offsets('item', n, 'user', n - 1)}, {_offsets('user', n, 'item', n)}"
    for n in range(1, 11)
)

BIAS_BASELINES = f"""
WITH {HISTORY_CTE}, overall AS (SELECT avg(rating) AS m FROM history),
centred AS (SELECT user_id, item_id, rating - (SELECT m FROM overall) AS residual FROM history),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM history), {_BIAS_ITERATION_CTES}
SELECT 'user' AS side, user_id AS entity_id, n AS rating_count, shift + (SELECT m FROM overall) AS baseline
FROM users_10
UNION ALL
SELECT 'item', item_id, n, shift + (SELECT m FROM overall) FROM items_10"""
