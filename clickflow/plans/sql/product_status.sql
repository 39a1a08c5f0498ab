-- Self-operated or third-party label from the numeric product_status flag in the JSON details.
SELECT product_id, product_name,
       CASE WHEN flag = 0 THEN 'self_operated' WHEN flag IS NOT NULL THEN 'third_party' END AS product_status
FROM (SELECT *, CASE WHEN json_valid(extend_info) THEN TRY_CAST(json_extract_string(extend_info, '$.product_status') AS DOUBLE) END AS flag
      FROM product_info)
