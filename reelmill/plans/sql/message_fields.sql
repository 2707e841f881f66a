SELECT * EXCLUDE (payload, msg_time, broken, whole_score), broken FROM {{unpacked_messages}}
