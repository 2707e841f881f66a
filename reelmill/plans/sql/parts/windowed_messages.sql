-- Every message once for each of its two sliding windows.
SELECT *,
       window_start + INTERVAL 60 SECOND AS window_end,
       concat('{"start":"', strftime(window_start, '%Y-%m-%dT%H:%M:%S.000Z'),
              '","end":"', strftime(window_end, '%Y-%m-%dT%H:%M:%S.000Z'), '"}') AS window_json
FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, msg_time) - to_seconds(unnest([0, 30])) AS window_start
      FROM {{unpacked_messages}})
