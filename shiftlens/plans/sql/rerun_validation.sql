-- Replay request outcome per site at 2026-04-06 00:10:00 with a 31-day limit.
WITH v AS (
  SELECT site_id, rerun_from, rerun_to,
         CASE WHEN rerun_from IS NULL OR rerun_to IS NULL THEN 'none'
              WHEN rerun_from < DATE '2026-04-06' - INTERVAL 31 DAY THEN 'too_old'
              WHEN rerun_from > rerun_to THEN 'reversed' ELSE 'ok' END AS outcome
  FROM run_control
)
SELECT site_id, outcome, CAST(CASE WHEN outcome = 'ok' THEN date_diff('day', rerun_from, rerun_to) + 1 ELSE 0 END AS INTEGER) AS days
FROM v
