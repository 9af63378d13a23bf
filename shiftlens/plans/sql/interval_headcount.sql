-- Scheduled and working agents per site and UTC quarter hour, by brute force over instants.
WITH ident AS (
  SELECT employee_sk, site_id FROM (
    SELECT employee_sk, site_id, row_number() OVER (PARTITION BY employee_sk ORDER BY updated_on DESC NULLS LAST, site_id DESC NULLS LAST) AS rn
    FROM employees WHERE employee_sk IS NOT NULL) WHERE rn = 1
),
latest_act AS (
  SELECT a.* FROM actual_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM actual_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
sched AS (SELECT employee_sk, start, stop FROM schedule_spans
          WHERE perspective_sk = '5001' AND (state_sk IS NULL OR state_sk <> '7000') AND start IS NOT NULL AND stop IS NOT NULL),
act AS (SELECT employee_sk, start, stop FROM latest_act WHERE (state_sk IS NULL OR state_sk <> '7000') AND start IS NOT NULL AND stop IS NOT NULL),
bounds AS (SELECT date_trunc('day', min(start)) AS lo, max(stop) AS hi FROM (SELECT start, stop FROM sched UNION ALL SELECT start, stop FROM act)),
instants AS (SELECT t FROM bounds, range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 15 MINUTE) r(t)),
s AS (SELECT DISTINCT i.t, x.employee_sk FROM instants i JOIN sched x ON x.start <= i.t AND i.t < x.stop),
w AS (SELECT DISTINCT i.t, x.employee_sk FROM instants i JOIN act x ON x.start <= i.t AND i.t < x.stop),
u AS (SELECT coalesce(s.t, w.t) AS t, coalesce(s.employee_sk, w.employee_sk) AS employee_sk,
             s.employee_sk IS NOT NULL AS is_s, w.employee_sk IS NOT NULL AS is_w
      FROM s FULL JOIN w ON s.t = w.t AND s.employee_sk = w.employee_sk)
SELECT e.site_id, u.t AS interval_start, CAST(count(*) FILTER (WHERE is_s) AS BIGINT) AS scheduled,
       CAST(count(*) FILTER (WHERE is_w) AS BIGINT) AS working
FROM u LEFT JOIN ident e USING (employee_sk) GROUP BY ALL
