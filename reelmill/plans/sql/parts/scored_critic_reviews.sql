SELECT *,
       CASE WHEN coalesce(given, '') = '' THEN 'missing'
            WHEN scale > 0 AND points <= scale THEN 'fraction'
            WHEN grade IS NOT NULL THEN 'grade'
            WHEN regexp_full_match(given, '\d+(\.\d+)?') THEN 'number'
            ELSE 'unreadable' END AS score_kind,
       CASE WHEN scale > 0 AND points <= scale THEN points / scale ELSE (grade - 1) / 12 END AS score
FROM (SELECT *,
             upper(trim(review_score, E' \t\r\n')) AS given,
             TRY_CAST(regexp_extract(given, '^(\d+(?:\.\d+)?) */ *(\d+(?:\.\d+)?)$', 1) AS DOUBLE) AS points,
             TRY_CAST(regexp_extract(given, '^(\d+(?:\.\d+)?) */ *(\d+(?:\.\d+)?)$', 2) AS DOUBLE) AS scale,
             list_position(['F', 'D-', 'D', 'D+', 'C-', 'C', 'C+', 'B-', 'B', 'B+', 'A-', 'A', 'A+'], given) AS grade
      FROM critic_reviews)
