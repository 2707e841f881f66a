SELECT director, count(*) AS title_count, coalesce(sum(verdicts), 0)::BIGINT AS verdict_count, avg(share) AS avg_fresh_share,
       first(rotten_tomatoes_link ORDER BY share DESC, verdicts DESC, rotten_tomatoes_link)
           FILTER (share IS NOT NULL) AS best_link
FROM (SELECT DISTINCT rotten_tomatoes_link, trim(entry, ' ') AS director
      FROM (SELECT rotten_tomatoes_link, unnest(string_split(directors, ',')) AS entry FROM movie_catalog))
LEFT JOIN (SELECT rotten_tomatoes_link, count(*) AS verdicts, avg(fresh) AS share FROM {{verdicts}} GROUP BY 1)
USING (rotten_tomatoes_link)
WHERE director <> '' AND rotten_tomatoes_link IS NOT NULL
GROUP BY director
