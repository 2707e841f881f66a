SELECT msg_partition, count(*) AS message_count, count(*) FILTER (lag > 0) AS out_of_order_count,
       count(*) FILTER (lag > 600000000) AS late_count, max(lag) // 1000 AS max_lag_ms,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets
FROM (SELECT *, greatest(max(epoch_us(msg_time)) OVER earlier - epoch_us(msg_time), 0) AS lag
      FROM critic_messages
      WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY msg_partition
