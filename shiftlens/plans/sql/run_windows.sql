-- Processing windows per site at 2026-04-06 00:10:00.
WITH d AS (
  SELECT site_id, DATE '2026-04-06' AS run_date FROM run_control
  UNION
  SELECT site_id, CAST(x AS DATE) FROM run_control, range(rerun_from, rerun_to + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)
  WHERE rerun_from IS NOT NULL AND rerun_to IS NOT NULL AND rerun_from >= DATE '2026-04-06' - INTERVAL 31 DAY AND rerun_from <= rerun_to
  UNION
  SELECT site_id, CAST(x AS DATE) FROM run_control, range(CAST(lasttime AS DATE), DATE '2026-04-07', INTERVAL 1 DAY) r(x)
  WHERE lasttime IS NOT NULL AND CAST(lasttime AS DATE) <> DATE '2026-04-06'
    AND lasttime < TIMESTAMP '2026-04-06 00:10:00' - INTERVAL 25 MINUTE
)
SELECT site_id, run_date, CAST(run_date AS TIMESTAMP) AS day_start, CAST(run_date - INTERVAL 2 DAY AS DATE) AS sched_from,
       CAST(run_date + INTERVAL 2 DAY AS DATE) AS sched_to,
       least(TIMESTAMP '2026-04-06 00:10:00', CAST(run_date AS TIMESTAMP) + INTERVAL 86399 SECOND) AS cutoff,
       least(TIMESTAMP '2026-04-06 00:10:00', CAST(run_date AS TIMESTAMP) + INTERVAL 86399 SECOND) < TIMESTAMP '2026-04-06 00:10:00' AS replay
FROM d
