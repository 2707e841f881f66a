SELECT avg(spoiler) AS spoiler_share FROM {{kept_reviews}}
