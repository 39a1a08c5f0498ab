-- The five products most often paid for in the same sessions as each product.
WITH items AS (
  SELECT session_id, trim(unnest(string_split(pay_product_ids, ','))) AS item FROM user_visit_action
), baskets AS (
  SELECT DISTINCT session_id, TRY_CAST(item AS BIGINT) AS p FROM items WHERE regexp_full_match(item, '[+-]?[0-9]+') AND TRY_CAST(item AS BIGINT) IS NOT NULL
), pairs AS (
  SELECT a.p AS product_id, b.p AS other_product_id, count(*) AS pair_count FROM baskets a JOIN baskets b USING (session_id) WHERE a.p <> b.p GROUP BY 1, 2
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY pair_count DESC, other_product_id) AS INTEGER) AS rank, other_product_id,
       pair_count, n AS basket_count, pair_count / n AS share
FROM pairs JOIN (SELECT p AS product_id, count(*) AS n FROM baskets GROUP BY 1) USING (product_id)
QUALIFY rank <= 5
