SELECT movie_id, user_id, is_spoiler AS given_flag, spoiler AS is_spoiler FROM {{typed_reviews}}
