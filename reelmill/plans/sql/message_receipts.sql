SELECT msg_partition, msg_offset, make_timestamp(epoch_us(msg_time)) AS msg_time, octet_length(payload)::INTEGER AS payload_bytes
FROM critic_messages
