-- pair_exclude_self: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
),
co AS (
  SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.item_id <> b.item_id
)
SELECT item_a, item_b, x AS rating_a, y AS rating_b FROM co
