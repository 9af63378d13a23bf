-- Control table after a cycle completing at 2026-04-06 00:10:00.
WITH c AS (
  SELECT *, (rerun_from IS NOT NULL AND rerun_to IS NOT NULL)
            OR (lasttime IS NOT NULL AND CAST(lasttime AS DATE) <> DATE '2026-04-06'
                AND lasttime < TIMESTAMP '2026-04-06 00:10:00' - INTERVAL 25 MINUTE) AS clear
  FROM run_control
)
SELECT site_id, TIMESTAMP '2026-04-06 00:10:00' AS lasttime,
       CASE WHEN clear THEN NULL ELSE rerun_from END AS rerun_from,
       CASE WHEN clear THEN NULL ELSE rerun_to END AS rerun_to
FROM c
