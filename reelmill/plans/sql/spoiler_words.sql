WITH flagged AS (SELECT * FROM {{kept_reviews}} WHERE is_spoiler IS NOT NULL AND review_text IS NOT NULL)
SELECT word, count(*) FILTER (is_spoiler) AS spoiler_reviews, count(*) FILTER (NOT is_spoiler) AS other_reviews,
       ((spoiler_reviews + 1) / (SELECT count(*) + 2 FROM flagged WHERE is_spoiler))
       / ((other_reviews + 1) / (SELECT count(*) + 2 FROM flagged WHERE NOT is_spoiler)) AS lift
FROM (SELECT is_spoiler,
             unnest(list_distinct(list_transform(regexp_extract_all(review_text, '\p{L}+'), lambda w: lower(w)))) AS word
      FROM flagged)
GROUP BY word
