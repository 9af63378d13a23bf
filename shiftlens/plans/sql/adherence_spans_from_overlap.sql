-- Overlaps of perspective-5001 schedule spans with newest-snapshot actual spans.
WITH latest_act AS (
  SELECT a.* FROM actual_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM actual_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
)
SELECT a.employee_sk, a.container_start, greatest(s.start, a.start) AS start, least(s.stop, a.stop) AS stop,
       s.state_sk AS scheduled_sk, a.state_sk AS actual_sk
FROM schedule_spans s JOIN latest_act a ON a.employee_sk = s.employee_sk
WHERE s.perspective_sk = '5001' AND s.start IS NOT NULL AND s.stop IS NOT NULL AND a.start IS NOT NULL AND a.stop IS NOT NULL
  AND greatest(s.start, a.start) < least(s.stop, a.stop)
