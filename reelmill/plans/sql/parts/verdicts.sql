SELECT *, (review_type = 'Fresh')::INTEGER AS fresh FROM critic_reviews WHERE review_type IN ('Fresh', 'Rotten')
