SELECT rotten_tomatoes_link, critic_name, review_score, score_kind, score FROM {{scored_critic_reviews}}
