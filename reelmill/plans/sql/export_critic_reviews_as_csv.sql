SELECT nullif(COLUMNS(*), '') FROM critic_reviews
