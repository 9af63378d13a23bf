-- Both stored facts after a cycle in the middle of the day.
WITH windows AS (SELECT NULL AS site_id, DATE '2026-04-05' AS run_date, TIMESTAMP '2026-04-05 13:20:00' AS cutoff),
core AS (
  SELECT perspective_sk AS p, (SELECT state_sk FROM perspective_states d WHERE d.perspective_sk = c.perspective_sk AND d.is_default
                               ORDER BY state_pos DESC LIMIT 1) AS s
  FROM perspective_states c WHERE code = 'CORE' ORDER BY perspective_pos LIMIT 1
),
ident AS (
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
  WHERE perspective_sk = (SELECT p FROM core) AND (state_sk IS NULL OR state_sk <> (SELECT s FROM core))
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
mode AS (
  SELECT coalesce(min(regexp_replace(value, '^\s+|\s+$', '', 'g')), '0') = '0' AS by_site
  FROM app_settings WHERE name = 'via_deployment'
),
shifts AS (
  SELECT r.*, w.cutoff, CASE WHEN by_site THEN site_agent ELSE external_id END AS agent,
         strftime(r.run_date, '%m%d%y') || '_' AS run_part, '_' || strftime(nominal_date, '%m%d%y') || '_XXXX_0' AS nominal_part
  FROM roster r JOIN windows w ON w.run_date = r.run_date AND (w.site_id IS NULL OR w.site_id = r.site_id), mode
  WHERE shift_start IS NOT NULL AND shift_stop IS NOT NULL AND (SELECT s FROM core) IS NOT NULL
    AND CASE WHEN by_site THEN site_agent ELSE external_id END IS NOT NULL
),
activity AS (
  SELECT a.* FROM actual_spans a WHERE fetched_at = (
    SELECT max(fetched_at) FROM actual_spans b WHERE b.employee_sk = a.employee_sk AND b.container_start = a.container_start)
),
spans AS (
  SELECT a.* FROM adherence_spans a WHERE fetched_at = (
    SELECT max(fetched_at) FROM adherence_spans b WHERE b.employee_sk = a.employee_sk AND b.container_start = a.container_start)
),
judged AS (
  SELECT agent || nominal_part AS session_id, agent, run_date, employee_sk, nominal_date, shift_start,
         cutoff >= shift_start + INTERVAL 15 MINUTE AS due,
         (SELECT min(a.start) FROM activity a WHERE a.employee_sk = s.employee_sk AND a.start <= s.cutoff
            AND (a.state_sk IS NULL OR a.state_sk <> (SELECT s FROM core))
            AND a.start BETWEEN s.shift_start - INTERVAL 3 HOUR AND s.shift_start + INTERVAL 3 HOUR) AS arrival
  FROM shifts s
),
rows_in_turn AS (
  SELECT *, due AND arrival IS NULL AS absent, due AND coalesce(arrival > shift_start + INTERVAL 15 MINUTE, FALSE) AS tardy FROM judged
),
keys AS (
  SELECT session_id, min_by(agent, (run_date, employee_sk)) AS agent,
         min_by(shift_start, (run_date, employee_sk)) AS seeded,
         min_by(struct_pack(a := absent, t := tardy, d := shift_start), (run_date, employee_sk)) FILTER (WHERE absent OR tardy) AS final,
         max_by(struct_pack(a := absent, t := tardy, d := shift_start), (run_date, employee_sk)) FILTER (WHERE due) AS last
  FROM rows_in_turn GROUP BY session_id
),
attendance AS (
  SELECT k.session_id, k.agent, coalesce(final.d, last.d, seeded) AS date_proc,
         coalesce(final.a, last.a, FALSE) AS absent, coalesce(final.t, last.t, FALSE) AS tardy
  FROM keys k LEFT JOIN attendance_history h ON h.session_id = k.session_id
  WHERE h.session_id IS NULL OR (last IS NOT NULL AND h.absent IS NOT TRUE AND h.tardy IS NOT TRUE)
),
cut AS (
  SELECT s.agent, s.run_part, s.nominal_part, s.run_date, s.employee_sk, s.shift_start,
         p.scheduled_sk IS NOT DISTINCT FROM p.actual_sk AS inside,
         trunc(date_diff('microsecond', p.start, least(p.stop, s.cutoff)) / 1000000) AS seconds
  FROM shifts s LEFT JOIN spans p ON p.employee_sk = s.employee_sk AND p.container_start = s.run_date AND p.start <= s.cutoff
    AND p.stop IS NOT NULL AND p.start >= s.shift_start AND least(p.stop, s.cutoff) <= s.shift_stop
),
adherence AS (
  SELECT * FROM (
    SELECT agent || '_' || run_part || ltrim(nominal_part, '_') AS session_id, agent, employee_sk, shift_start AS date_proc,
           CAST(coalesce(sum(seconds) FILTER (WHERE inside), 0) AS BIGINT) AS in_seconds,
           CAST(coalesce(sum(seconds) FILTER (WHERE NOT inside), 0) AS BIGINT) AS out_seconds
    FROM cut GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY employee_sk DESC) = 1
)
SELECT 'attendance' AS fact, session_id, agent, TIMESTAMP '2026-04-05 13:20:00' AS date_orig, date_proc, absent, tardy,
       CAST(NULL AS BIGINT) AS in_seconds, CAST(NULL AS BIGINT) AS out_seconds FROM attendance
UNION ALL SELECT 'attendance', session_id, agent, date_orig, date_proc, absent, tardy, NULL, NULL
FROM attendance_history WHERE session_id NOT IN (SELECT session_id FROM attendance)
UNION ALL SELECT 'adherence', session_id, agent, TIMESTAMP '2026-04-05 13:20:00', date_proc, NULL, NULL, in_seconds, out_seconds FROM adherence
UNION ALL SELECT 'adherence', session_id, agent, date_orig, date_proc, NULL, NULL, in_seconds, out_seconds
FROM adherence_history WHERE session_id NOT IN (SELECT session_id FROM adherence)
