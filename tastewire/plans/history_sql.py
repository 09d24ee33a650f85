"""Reference SQL for the rating history queries."""

from tastewire.plans.inputs_sql import HISTORY_CTE

_CSV_CTE = r"""csv AS (
    SELECT file_name, integers[1] AS user_id, integers[2] AS item_id,
           CASE WHEN regexp_full_match(fields[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                THEN try_cast(fields[3] AS FLOAT) END AS rating,
           integers[4] AS rated_at
    FROM (SELECT file_name,
                 [trim(regexp_replace(trim(f), '^"(.*)"$', '\1'))
                  FOR f IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS fields,
                 [CASE WHEN regexp_full_match(f, '[+-]?\d+') THEN try_cast(f AS BIGINT) END FOR f IN fields] AS integers
          FROM rating_lines
          WHERE regexp_matches(line, '\S') AND line <> 'userId,movieId,rating,timestamp'))"""

TYPED_CSV_RATINGS = f"WITH {_CSV_CTE} SELECT * FROM csv"

VALID_RATINGS = f"WITH {HISTORY_CTE} SELECT * FROM history"

RATING_VALIDATION_STATUSES = """
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN user_id IS NULL OR item_id IS NULL OR rated_at IS NULL OR rating IS NULL OR isnan(rating)
            THEN 'incomplete'
            WHEN rating < 0.5 OR rating > 5 THEN 'out_of_range' ELSE 'valid' END AS verdict
FROM ratings"""

MERGED_RATINGS = f"""
WITH {HISTORY_CTE}, {_CSV_CTE},
offers AS (
    SELECT user_id, item_id, rating, rated_at, 0 AS from_csv FROM history
    UNION ALL
    SELECT user_id, item_id, rating, rated_at, 1 FROM csv
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5)
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN min(from_csv) OVER (PARTITION BY user_id, item_id) = 1 THEN 'inserted'
            WHEN from_csv = 1 THEN 'updated' ELSE 'kept' END AS outcome
FROM offers
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, from_csv DESC, rating DESC) = 1"""
