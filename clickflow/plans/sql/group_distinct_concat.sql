-- Per area, the distinct 'id:name' city labels sorted by code point and joined by commas.
SELECT area, coalesce(array_to_string(list_sort(list_distinct(list(CAST(city_id AS VARCHAR) || ':' || city_name))), ','), '') AS cities
FROM city_info GROUP BY area
