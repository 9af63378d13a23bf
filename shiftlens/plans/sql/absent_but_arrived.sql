-- Keys the hourly checks leave absent although an arrival exists in the band.
WITH ident AS (
  SELECT e.employee_sk, e.site_id, u.user_sk,
         nullif(regexp_replace(u.external_id, '^\s+|\s+$', '', 'g'), '') AS external_id,
         CASE WHEN e.site_id IS NOT NULL THEN e.site_id || '_' || e.employee_sk END AS site_agent
  FROM (SELECT employee_sk, site_id FROM (
          SELECT employee_sk, site_id, row_number() OVER (PARTITION BY employee_sk ORDER BY updated_on DESC NULLS LAST, site_id DESC NULLS LAST) AS rn
          FROM employees WHERE employee_sk IS NOT NULL) WHERE rn = 1) e
  LEFT JOIN (SELECT employee_sk, user_sk, external_id FROM (
          SELECT employee_sk, user_sk, external_id, row_number() OVER (PARTITION BY employee_sk ORDER BY user_sk) AS rn
          FROM wfm_users WHERE active AND employee_sk IS NOT NULL) WHERE rn = 1) u
  ON u.employee_sk = e.employee_sk
),
work AS (
  SELECT * FROM schedule_spans
  WHERE perspective_sk = '5001' AND (state_sk IS NULL OR state_sk <> '7000')
    AND employee_sk IS NOT NULL AND nominal_date IS NOT NULL
),
span_days AS (
  SELECT CAST(start AS DATE) AS run_date, employee_sk, nominal_date, start, stop FROM work WHERE start IS NOT NULL
  UNION ALL
  SELECT CAST(stop AS DATE), employee_sk, nominal_date, start, stop FROM work
  WHERE stop IS NOT NULL AND (start IS NULL OR CAST(stop AS DATE) <> CAST(start AS DATE))
),
shift_days AS (
  SELECT DISTINCT run_date, employee_sk, nominal_date, shift_start, shift_stop FROM (
    SELECT CAST(shift_start AS DATE) AS run_date, * FROM segment_summaries WHERE shift_start IS NOT NULL
    UNION ALL
    SELECT CAST(shift_stop AS DATE), * FROM segment_summaries
    WHERE shift_stop IS NOT NULL AND (shift_start IS NULL OR CAST(shift_stop AS DATE) <> CAST(shift_start AS DATE))
  ) WHERE employee_sk IS NOT NULL
),
first_shift AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, employee_sk, nominal_date ORDER BY shift_start NULLS FIRST, shift_stop NULLS FIRST) AS rn
    FROM shift_days) WHERE rn = 1
),
roster AS (
  SELECT r.run_date, r.employee_sk, r.nominal_date, r.span_start, r.span_stop,
         s.shift_start, s.shift_stop, i.site_id, i.external_id, i.site_agent
  FROM (SELECT run_date, employee_sk, nominal_date, min(start) AS span_start, max(stop) AS span_stop
        FROM span_days GROUP BY run_date, employee_sk, nominal_date) r
  LEFT JOIN first_shift s USING (run_date, employee_sk, nominal_date)
  LEFT JOIN ident i ON i.employee_sk = r.employee_sk
),
shifts AS (
  SELECT * FROM roster WHERE shift_start IS NOT NULL AND shift_stop IS NOT NULL AND site_agent IS NOT NULL
),
latest_act AS (
  SELECT a.* FROM actual_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM actual_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
cands AS (
  SELECT s.run_date, s.employee_sk, s.nominal_date, s.shift_start, a.start AS span_start, a.state_sk
  FROM shifts s JOIN latest_act a ON a.employee_sk = s.employee_sk
  WHERE (a.state_sk IS NULL OR a.state_sk <> '7000')
    AND a.start BETWEEN s.shift_start - INTERVAL 180 MINUTE AND s.shift_start + INTERVAL 180 MINUTE
    AND a.start <= CAST(s.run_date AS TIMESTAMP) + INTERVAL 86399 SECOND
),
arrivals AS (
  SELECT s.*, (SELECT min(c.span_start) FROM cands c WHERE c.run_date = s.run_date AND c.employee_sk = s.employee_sk AND c.nominal_date = s.nominal_date) AS arrival
  FROM shifts s
),
checks AS (
  SELECT a.*, c.t AS check_at,
         site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS session_id,
         (SELECT min(x.span_start) FROM cands x WHERE x.run_date = a.run_date AND x.employee_sk = a.employee_sk
            AND x.nominal_date = a.nominal_date AND x.span_start <= c.t) AS seen
  FROM arrivals a,
       (SELECT CAST(d.run_date AS TIMESTAMP) + to_hours(h) AS t, d.run_date AS day
        FROM (SELECT DISTINCT run_date FROM shifts) d, range(1, 24) hh(h)
        UNION ALL
        SELECT CAST(run_date AS TIMESTAMP) + INTERVAL 86399 SECOND, run_date
        FROM (SELECT DISTINCT run_date FROM shifts)) c
  WHERE c.day = a.run_date AND c.t >= a.shift_start + INTERVAL 15 MINUTE
),
v AS (
  SELECT session_id, check_at, seen IS NULL AS absent, seen IS NOT NULL AND seen > shift_start + INTERVAL 15 MINUTE AS tardy
  FROM checks
),
latch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY check_at) AS rn FROM v WHERE absent OR tardy) WHERE rn = 1
),
keys AS (
  SELECT DISTINCT site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS session_id, site_agent AS agent, nominal_date FROM shifts
),
seq AS (
SELECT k.session_id, k.agent, k.nominal_date, coalesce(l.absent, FALSE) AS absent, coalesce(l.tardy, FALSE) AS tardy,
       l.check_at AS first_final_check
FROM keys k LEFT JOIN latch l USING (session_id)
),
firsts AS (
  SELECT * FROM (
    SELECT site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS session_id, arrival, shift_start,
           row_number() OVER (PARTITION BY site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' ORDER BY arrival, shift_start) AS rn
    FROM arrivals WHERE arrival IS NOT NULL) WHERE rn = 1
)
SELECT s.session_id, s.agent, s.nominal_date, f.arrival,
       CAST(trunc((epoch_us(f.arrival) - epoch_us(f.shift_start)) / 60000000.0) AS BIGINT) AS late_minutes,
       s.first_final_check
FROM seq s JOIN firsts f USING (session_id) WHERE s.absent
