-- All keys a processing cycle asks for at 2026-04-06 00:10:00, step by step.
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
d AS (
  SELECT site_id, DATE '2026-04-06' AS run_date FROM run_control
  UNION
  SELECT site_id, CAST(x AS DATE) FROM run_control, range(rerun_from, rerun_to + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)
  WHERE rerun_from IS NOT NULL AND rerun_to IS NOT NULL AND rerun_from >= DATE '2026-04-06' - INTERVAL 31 DAY AND rerun_from <= rerun_to
  UNION
  SELECT site_id, CAST(x AS DATE) FROM run_control, range(CAST(lasttime AS DATE), DATE '2026-04-07', INTERVAL 1 DAY) r(x)
  WHERE lasttime IS NOT NULL AND CAST(lasttime AS DATE) <> DATE '2026-04-06'
    AND lasttime < TIMESTAMP '2026-04-06 00:10:00' - INTERVAL 25 MINUTE
),
windows AS (
SELECT site_id, run_date, CAST(run_date AS TIMESTAMP) AS day_start, CAST(run_date - INTERVAL 2 DAY AS DATE) AS sched_from,
       CAST(run_date + INTERVAL 2 DAY AS DATE) AS sched_to,
       least(TIMESTAMP '2026-04-06 00:10:00', CAST(run_date AS TIMESTAMP) + INTERVAL 86399 SECOND) AS cutoff,
       least(TIMESTAMP '2026-04-06 00:10:00', CAST(run_date AS TIMESTAMP) + INTERVAL 86399 SECOND) < TIMESTAMP '2026-04-06 00:10:00' AS replay
FROM d
),
grp AS (SELECT DISTINCT group_sk FROM supergroups WHERE code = 'CORE' AND group_sk IS NOT NULL),
members AS (
  SELECT DISTINCT w.site_id, w.run_date, w.cutoff, w.day_start, w.sched_from, w.sched_to, i.employee_sk
  FROM windows w JOIN ident i ON i.site_id = w.site_id JOIN group_memberships m ON m.employee_sk = i.employee_sk
  WHERE m.group_sk IN (SELECT group_sk FROM grp) AND m.from_date <= w.run_date + INTERVAL 2 DAY
    AND (m.to_date IS NULL OR (m.to_date >= w.run_date - INTERVAL 2 DAY AND m.from_date <= m.to_date))
),
due AS (
  SELECT m.*, s.shift_start, s.shift_stop FROM members m JOIN shift_days s ON s.run_date = m.run_date AND s.employee_sk = m.employee_sk
),
asked AS (SELECT DISTINCT site_id, run_date, cutoff, day_start, employee_sk FROM due),
bounds AS (SELECT site_id, run_date, min(shift_start) AS low, max(shift_stop) AS high FROM due GROUP BY ALL),
active AS (
  SELECT a.site_id, a.run_date, min(r.shift_start) - INTERVAL 180 MINUTE AS low
  FROM asked a JOIN roster r ON r.run_date = a.run_date AND r.employee_sk = a.employee_sk GROUP BY ALL
),
mode AS (
  SELECT coalesce(min(trim(value, E' \t\n\r\f\v')), '0') <> '0' AS external FROM app_settings WHERE name = 'via_deployment'
),
plan AS (
  SELECT site_id, run_date, 1 AS step, 'Perspectives' AS endpoint, CAST(NULL AS VARCHAR) AS key,
         CAST(NULL AS TIMESTAMP) AS requested_from, CAST(NULL AS TIMESTAMP) AS requested_to FROM windows
  UNION ALL SELECT site_id, run_date, 2, 'EmployeeSuperGroups', NULL, NULL, NULL FROM windows
  UNION ALL SELECT site_id, run_date, 3, 'Employees', group_sk, CAST(sched_from AS TIMESTAMP), CAST(sched_to AS TIMESTAMP) FROM windows, grp
  UNION ALL SELECT site_id, run_date, 4, 'Users', NULL, NULL, NULL FROM windows, mode WHERE external
  UNION ALL SELECT site_id, run_date, 5, 'Summaries', employee_sk, CAST(sched_from AS TIMESTAMP), CAST(sched_to AS TIMESTAMP) FROM members
  UNION ALL SELECT site_id, run_date, 6, 'TimePeriodResolution', employee_sk, low, high
            FROM asked JOIN bounds USING (site_id, run_date) WHERE low <= high
  UNION ALL SELECT site_id, run_date, 7, 'ContainerSpans', employee_sk, low, cutoff
            FROM asked JOIN active USING (site_id, run_date) WHERE low <= cutoff
  UNION ALL SELECT site_id, run_date, 8, 'ContainerSpans', employee_sk, day_start, cutoff FROM asked WHERE day_start <= cutoff
)
SELECT * FROM plan
