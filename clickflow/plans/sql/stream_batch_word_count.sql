-- Word counts summed over all micro-batches: space-separated tokens of distinct records.
WITH records AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, value FROM word_lines WHERE value IS NOT NULL
), split AS (
  SELECT kafka_partition, kafka_offset,
         CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM records
), tokens AS (
  SELECT kafka_partition, kafka_offset, CAST(i AS INTEGER) AS position, toks[i + 1] AS word
  FROM (SELECT kafka_partition, kafka_offset, toks, unnest(range(len(toks))) AS i FROM split)
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word
