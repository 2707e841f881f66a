SELECT msg_partition, msg_offset, critic_name, publisher_name FROM {{unpacked_messages}} WHERE top_critic = 'True'
