WITH lost AS (SELECT * FROM {{unpacked_messages}} WHERE broken)
SELECT * EXCLUDE (payload, broken, whole_score)
FROM (WITH critic_messages AS (
          SELECT msg_partition, msg_offset, msg_time,
                 encode(array_to_string(list_transform(regexp_extract_all(try(decode(payload)), '(?s)\\.|[^\\]+'),
                                                       lambda piece: if(piece = '\x', '\u00', piece)), '')) AS payload
          FROM lost)
      SELECT * FROM {{unpacked_messages}})
WHERE NOT broken
