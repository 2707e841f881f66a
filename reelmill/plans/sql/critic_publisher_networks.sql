WITH RECURSIVE bylines AS (
    SELECT DISTINCT critic_name, publisher_name FROM critic_reviews WHERE critic_name <> '' AND publisher_name <> ''
), links AS (
    SELECT DISTINCT a.publisher_name AS one, b.publisher_name AS other FROM bylines a JOIN bylines b USING (critic_name)
), reached (publisher_name, origin) AS (
    SELECT DISTINCT publisher_name, publisher_name FROM bylines
    UNION SELECT other, origin FROM reached JOIN links ON one = publisher_name WHERE origin < other
), members AS (SELECT publisher_name, min(origin) AS network FROM reached GROUP BY 1)
SELECT *
FROM members
JOIN (SELECT network, count(DISTINCT publisher_name) AS publisher_count, count(DISTINCT critic_name) AS critic_count
      FROM members JOIN bylines USING (publisher_name) GROUP BY network) USING (network)
