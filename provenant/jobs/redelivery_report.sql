-- Per topic partition: deliveries, messages, redeliveries and offset gaps.
WITH o AS (SELECT src_partition, src_offset, count(*) AS n FROM topic_messages GROUP BY ALL)
SELECT src_partition, CAST(sum(n) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS redelivered, CAST(sum(n) - count(*) AS BIGINT) AS extra,
       min(src_offset) AS min_offset, max(src_offset) AS max_offset,
       CAST(max(src_offset) - min(src_offset) + 1 - count(*) AS BIGINT) AS missing
FROM o GROUP BY src_partition
