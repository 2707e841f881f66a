SELECT date_trunc('hour', msg_time) AS hour_start, msg_partition,
       count(*) FILTER (NOT broken) AS archived_count, count(*) FILTER (broken) AS quarantined_count,
       coalesce(sum(length(review_content)), 0)::BIGINT AS content_chars,
       coalesce(sum(octet_length(payload)) FILTER (broken), 0)::BIGINT AS quarantined_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {{unpacked_messages}} GROUP BY ALL
