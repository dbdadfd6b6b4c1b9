-- heavy_users: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
),
per AS (
  SELECT user_id, sum(c) AS d, sum(c) * sum(c) - sum(c * c) AS fanout
  FROM (SELECT user_id, item_id, count(*) AS c FROM r GROUP BY user_id, item_id) GROUP BY user_id
)
SELECT user_id, d, fanout,
       CASE WHEN sum(fanout) OVER () > 0 THEN fanout / sum(fanout) OVER () ELSE 0.0 END AS share
FROM per ORDER BY fanout DESC, user_id LIMIT 100
