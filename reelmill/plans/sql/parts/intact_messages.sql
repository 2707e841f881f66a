SELECT coalesce(COLUMNS(*), '')
FROM (SELECT * EXCLUDE (msg_partition, msg_offset, broken) FROM {{message_fields}} WHERE NOT broken)
