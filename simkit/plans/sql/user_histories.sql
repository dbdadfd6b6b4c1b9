-- user_histories: DuckDB reference over the tables as views.
WITH r AS (
  SELECT user_id, item_id, rating FROM ratings
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
)
SELECT user_id, count(*) AS n,
       list(struct_pack(item_id := item_id, rating := rating) ORDER BY item_id, rating) AS history
FROM r GROUP BY user_id
