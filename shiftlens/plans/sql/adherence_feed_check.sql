-- Employee days whose delivered adherence spans differ from schedule and activity by over a minute.
WITH latest_act AS (
  SELECT a.* FROM actual_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM actual_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
derived AS (
SELECT a.employee_sk, a.container_start, greatest(s.start, a.start) AS start, least(s.stop, a.stop) AS stop,
       s.state_sk AS scheduled_sk, a.state_sk AS actual_sk
FROM schedule_spans s JOIN latest_act a ON a.employee_sk = s.employee_sk
WHERE s.perspective_sk = '5001' AND s.start IS NOT NULL AND s.stop IS NOT NULL AND a.start IS NOT NULL AND a.stop IS NOT NULL
  AND greatest(s.start, a.start) < least(s.stop, a.stop)
),
delivered AS (
  SELECT a.* FROM adherence_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM adherence_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
pieces AS (
  SELECT 'd' AS side, employee_sk, container_start, start, stop, scheduled_sk, actual_sk FROM delivered
  UNION ALL SELECT 'o', * FROM derived
),
timed AS (
  SELECT *, coalesce(CAST(trunc((epoch_us(stop) - epoch_us(start)) / 1000000.0) AS BIGINT), 0) AS s,
         scheduled_sk IS NOT DISTINCT FROM actual_sk AS inside
  FROM pieces
),
summed AS (
  SELECT employee_sk, container_start,
         CAST(sum(CASE WHEN side = 'd' AND inside THEN s ELSE 0 END) AS BIGINT) AS delivered_in,
         CAST(sum(CASE WHEN side = 'd' AND NOT inside THEN s ELSE 0 END) AS BIGINT) AS delivered_out,
         CAST(sum(CASE WHEN side = 'o' AND inside THEN s ELSE 0 END) AS BIGINT) AS derived_in,
         CAST(sum(CASE WHEN side = 'o' AND NOT inside THEN s ELSE 0 END) AS BIGINT) AS derived_out
  FROM timed GROUP BY employee_sk, container_start
)
SELECT * FROM summed WHERE abs(delivered_in - derived_in) > 60 OR abs(delivered_out - derived_out) > 60
