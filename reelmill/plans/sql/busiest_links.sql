SELECT row_number() OVER (ORDER BY count(*) DESC, rotten_tomatoes_link)::INTEGER AS place, rotten_tomatoes_link,
       count(*) AS review_count
FROM {{unpacked_messages}} WHERE rotten_tomatoes_link IS NOT NULL GROUP BY rotten_tomatoes_link QUALIFY place <= 10
