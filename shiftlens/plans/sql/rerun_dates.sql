-- Every date of each accepted replay range.
SELECT site_id, CAST(d AS DATE) AS run_date
FROM run_control, range(rerun_from, rerun_to + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
WHERE rerun_from IS NOT NULL AND rerun_to IS NOT NULL AND rerun_from >= DATE '2026-04-06' - INTERVAL 31 DAY
  AND rerun_from <= rerun_to
