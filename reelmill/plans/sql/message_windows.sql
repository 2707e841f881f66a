SELECT msg_partition, msg_offset, window_start, window_end FROM {{windowed_messages}}
