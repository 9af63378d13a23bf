-- Seconds scheduled, actual and in adherence per employee, container and state.
WITH l AS (
  SELECT a.*, coalesce(CAST(trunc((epoch_us(a.stop) - epoch_us(a.start)) / 1000000.0) AS BIGINT), 0) AS secs
  FROM adherence_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM adherence_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
states AS (
  SELECT DISTINCT employee_sk, container_start, scheduled_sk AS state_sk FROM l
  UNION
  SELECT DISTINCT employee_sk, container_start, actual_sk FROM l
)
SELECT s.employee_sk, s.container_start, s.state_sk,
  CAST(coalesce((SELECT sum(secs) FROM l WHERE l.employee_sk = s.employee_sk AND l.container_start = s.container_start AND l.scheduled_sk IS NOT DISTINCT FROM s.state_sk), 0) AS BIGINT) AS scheduled,
  CAST(coalesce((SELECT sum(secs) FROM l WHERE l.employee_sk = s.employee_sk AND l.container_start = s.container_start AND l.actual_sk IS NOT DISTINCT FROM s.state_sk), 0) AS BIGINT) AS actual,
  CAST(coalesce((SELECT sum(secs) FROM l WHERE l.employee_sk = s.employee_sk AND l.container_start = s.container_start AND l.scheduled_sk IS NOT DISTINCT FROM s.state_sk AND l.actual_sk IS NOT DISTINCT FROM s.state_sk), 0) AS BIGINT) AS in_adherence
FROM states s
