-- Adds `record` to the enclosing statement's `texts`: their `body` as a standard JSON object, or null if broken.
-- Every string token is rewritten with double quotes first, because DuckDB reads no others.
SELECT *, CASE WHEN json_valid(rewritten) AND ltrim(rewritten, E' \t\r\n') LIKE '{%' THEN rewritten END AS record
FROM (SELECT *, array_to_string(list_transform(
                 regexp_extract_all(body, $$(?s)"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"']+|.$$),
                 lambda token: CASE WHEN length(token) > 1 AND left(token, 1) IN ('"', $$'$$)
                     THEN concat('"', array_to_string(list_transform(
                              regexp_extract_all(token[2:-2], $$(?s)\\.|"|[^\\"]+$$),
                              lambda piece: CASE piece WHEN $$\'$$ THEN $$'$$ WHEN '"' THEN '\"' ELSE piece END), ''), '"')
                     ELSE token END), '') AS rewritten
      FROM texts)
