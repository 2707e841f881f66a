WITH votes AS (
    SELECT rotten_tomatoes_link AS link, critic_name, min(fresh) AS fresh
    FROM {{verdicts}} WHERE rotten_tomatoes_link IS NOT NULL AND critic_name IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT review_type) = 1
), compared AS (
    SELECT v.critic_name, count(*) FILTER (o.fresh = v.fresh) AS same, count(*) FILTER (o.fresh <> v.fresh) AS opposed
    FROM votes v LEFT JOIN votes o ON o.link = v.link AND o.critic_name <> v.critic_name
    GROUP BY v.critic_name, v.link
)
SELECT critic_name, count(*) AS vote_count, count(*) FILTER (same <> opposed) AS compared_count,
       count(*) FILTER (same > opposed) AS agreed_count, agreed_count / nullif(compared_count, 0) AS agreement
FROM compared GROUP BY critic_name
