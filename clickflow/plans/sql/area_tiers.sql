-- Each city's area with its tier label (exact match; anything else is tier E).
SELECT city_id, area,
       CASE WHEN area IN ('华北', '华东') THEN 'A级' WHEN area IN ('华南', '华中') THEN 'B级'
            WHEN area IN ('西北', '西南') THEN 'C级' WHEN area = '东北' THEN 'D级' ELSE 'E级' END AS area_level
FROM city_info
