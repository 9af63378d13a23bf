-- Runs of three or more consecutive absent shifts per agent.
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
j AS (
  SELECT *, CAST(run_date AS TIMESTAMP) + INTERVAL 86399 SECOND >= shift_start + INTERVAL 15 MINUTE AS judged,
         shift_start + INTERVAL 15 MINUTE AS deadline
  FROM arrivals
),
replay AS (
SELECT run_date, employee_sk, site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS session_id,
       site_agent AS agent, 'XXXX' AS campaign, nominal_date, shift_start AS date_proc, judged, TRUE AS rostered,
       judged AND arrival IS NULL AS absent,
       judged AND arrival IS NOT NULL AND arrival > deadline AS tardy
FROM j
),
seeds AS (
  SELECT session_id, agent, 'XXXX' AS campaign, nominal_date, shift_start AS date_proc, TRUE AS rostered, FALSE AS absent, FALSE AS tardy, employee_sk
  FROM (SELECT site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS session_id, site_agent AS agent, nominal_date, shift_start, employee_sk,
               row_number() OVER (PARTITION BY site_agent || '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' ORDER BY run_date, employee_sk) AS rn
        FROM shifts) WHERE rn = 1
),
latched AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY run_date, employee_sk) AS rn
                 FROM replay WHERE judged AND (absent OR tardy)) WHERE rn = 1
),
lastj AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY run_date DESC, employee_sk DESC) AS rn
                 FROM replay WHERE judged) WHERE rn = 1
),
verdicts AS (
  SELECT s.session_id, coalesce(l.date_proc, j.date_proc, s.date_proc) AS date_proc, s.agent, s.campaign, TRUE AS rostered,
         coalesce(l.absent, j.absent, FALSE) AS absent, coalesce(l.tardy, j.tardy, FALSE) AS tardy, s.nominal_date, s.employee_sk,
         j.session_id IS NOT NULL AS judged
  FROM seeds s LEFT JOIN latched l USING (session_id) LEFT JOIN lastj j USING (session_id)
),
o AS (SELECT agent, nominal_date, absent,
             row_number() OVER (PARTITION BY agent ORDER BY nominal_date, date_proc, session_id)
             - row_number() OVER (PARTITION BY agent, absent ORDER BY nominal_date, date_proc, session_id) AS island
      FROM verdicts)
SELECT agent, min(nominal_date) AS streak_start, max(nominal_date) AS streak_end, CAST(count(*) AS BIGINT) AS shifts
FROM o WHERE absent GROUP BY agent, island HAVING count(*) >= 3
