-- Sites silent across a date change for more than 25 minutes before 2026-04-06 00:10:00.
SELECT site_id, CAST(lasttime AS DATE) AS replay_from, DATE '2026-04-06' AS replay_to
FROM run_control
WHERE lasttime IS NOT NULL AND CAST(lasttime AS DATE) <> DATE '2026-04-06'
  AND lasttime < TIMESTAMP '2026-04-06 00:10:00' - INTERVAL 25 MINUTE
