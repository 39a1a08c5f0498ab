-- Each distinct ad-click record once, with its position and text value.
SELECT DISTINCT topic, kafka_partition, kafka_offset, arrival_time, value FROM ad_log
