-- rating_prediction_holdout: DuckDB reference over the tables as views.
WITH usable AS (
  SELECT user_id, item_id, rating, ts FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
), held AS (
  SELECT user_id, item_id, rating FROM usable
  WHERE user_id IN (SELECT user_id FROM usable GROUP BY user_id HAVING count(DISTINCT item_id) > 1)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC, rating DESC) = 1
), r AS (
  SELECT user_id, item_id, rating FROM usable ANTI JOIN held USING (user_id, item_id)
),
co AS (
  SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
),
m AS (
  SELECT item_a, item_b, count(*) AS n, sum(x) AS sum_x, sum(y) AS sum_y,
         sum(x * x) AS sum_xx, sum(y * y) AS sum_yy, sum(x * y) AS sum_xy
  FROM co GROUP BY item_a, item_b
),
raw AS (
  SELECT item_a, item_b, n,
         CASE WHEN sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)) = 0
              THEN 0.0
              ELSE (n * sum_xy - sum_x * sum_y)
                   / (sqrt(greatest(n * sum_xx - sum_x * sum_x, 0)) * sqrt(greatest(n * sum_yy - sum_y * sum_y, 0)))
         END AS r
  FROM m WHERE n >= 10
), c AS (
  SELECT item_a, item_b, n, r,
         CASE WHEN abs(r) <= 0.0005 THEN 0.0 ELSE CAST(printf('%.3f', r) AS DOUBLE) END + 0.0 AS corr
  FROM raw
), p AS (
  SELECT h.user_id, sum(round(c.corr * 1000) * r.rating) / sum(round(c.corr * 1000)) AS prediction
  FROM held h JOIN r ON r.user_id = h.user_id JOIN c ON c.item_a = r.item_id AND c.item_b = h.item_id
  WHERE c.corr > 0 GROUP BY h.user_id
)
SELECT user_id, item_id, rating, prediction FROM held LEFT JOIN p USING (user_id)
