-- Out-of-adherence spans of at least 600 seconds inside shifts.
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
latest_adh AS (
  SELECT a.* FROM adherence_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM adherence_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
pairs AS (
  SELECT s.run_date, s.employee_sk, s.nominal_date, s.shift_start, s.site_agent, a.start, a.stop, a.scheduled_sk, a.actual_sk,
         CAST(trunc((epoch_us(a.stop) - epoch_us(a.start)) / 1000000.0) AS BIGINT) AS seconds,
         a.scheduled_sk IS NOT DISTINCT FROM a.actual_sk AS inside
  FROM shifts s JOIN latest_adh a
    ON a.employee_sk = s.employee_sk AND a.container_start = CAST(s.run_date AS TIMESTAMP)
   AND a.start >= s.shift_start AND a.stop <= s.shift_stop
)
SELECT site_agent || '_' || strftime(run_date, '%m%d%y') || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS session_id,
       start, stop, scheduled_sk, actual_sk, seconds
FROM pairs WHERE NOT inside AND seconds >= 600
