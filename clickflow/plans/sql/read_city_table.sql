-- The whole city dimension.
SELECT CAST(city_id AS BIGINT) AS city_id, city_name, area FROM city_info
