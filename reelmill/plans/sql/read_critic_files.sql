SELECT * EXCLUDE (field_count), field_count <> 8 AS ragged FROM {{critic_records}}
