-- Every movie with its rating, release and running time read from their text.
SELECT *,
       CASE WHEN regexp_full_match(rating, number_form) AND isfinite(TRY_CAST(rating AS DOUBLE))
            THEN TRY_CAST(rating AS DOUBLE) END AS score,
       CASE WHEN regexp_full_match(released, '\d{4}-\d{1,2}-\d{1,2}') THEN TRY_CAST(released AS DATE) END AS release_day,
       year(TRY_CAST(CASE WHEN regexp_full_match(released, '\d{4}') THEN released || '-1-1'
                          WHEN regexp_full_match(released, '\d{4}-\d{1,2}') THEN released || '-1'
                          ELSE regexp_extract(released, '^(\d{4}-\d{1,2}-\d{1,2})(' || time_form || ')?$', 1)
                     END AS DATE))::INTEGER AS release_year,
       CASE WHEN regexp_full_match(hours_text, number_form) AND regexp_full_match(minutes_text, number_form)
            THEN TRY_CAST(hours_text AS DOUBLE) * 60 + TRY_CAST(minutes_text AS DOUBLE) END AS strict_minutes,
       CASE WHEN compact <> '' AND regexp_full_match(compact, '(\d{1,4}h)?(\d{1,4}min)?')
            THEN coalesce(TRY_CAST(regexp_extract(compact, '(\d+)h', 1) AS INTEGER), 0) * 60
               + coalesce(TRY_CAST(regexp_extract(compact, '(\d+)min', 1) AS INTEGER), 0) END AS lenient_minutes
FROM (SELECT *,
             '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*' AS number_form,
             '[ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?)?( ?(Z|UTC|GMT|[+-]\d\d(:?\d\d)?))?' AS time_form,
             trim(release_date, E' \t\r\n') AS released,
             string_split(duration, 'h')[1] AS hours_text,
             string_split(string_split(duration, 'min')[1], ' ')[2] AS minutes_text,
             lower(regexp_replace(duration, '[ \t\r\n]', '', 'g')) AS compact
      FROM movies)
