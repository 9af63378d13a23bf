-- Repeated, overlapping and reversed spans per employee for both span feeds.
WITH latest_act AS (
  SELECT a.* FROM actual_spans a
  JOIN (SELECT employee_sk, container_start, max(fetched_at) AS f FROM actual_spans GROUP BY ALL) m
    ON a.employee_sk = m.employee_sk AND a.container_start = m.container_start AND a.fetched_at = m.f
),
s AS (SELECT * FROM schedule_spans WHERE perspective_sk = '5001' AND start IS NOT NULL AND stop IS NOT NULL),
a AS (SELECT * FROM latest_act WHERE start IS NOT NULL AND stop IS NOT NULL),
s_rep AS (SELECT employee_sk, sum(n - 1) AS repeated FROM (SELECT employee_sk, perspective_sk, start, stop, state_sk, nominal_date, count(*) AS n FROM s GROUP BY ALL) GROUP BY employee_sk),
a_rep AS (SELECT employee_sk, sum(n - 1) AS repeated FROM (SELECT employee_sk, container_start, container_stop, start, stop, state_sk, fetched_at, count(*) AS n FROM a GROUP BY ALL) GROUP BY employee_sk),
s_prev AS (SELECT employee_sk, start, stop,
             max(stop) OVER (PARTITION BY employee_sk ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM s),
a_prev AS (SELECT employee_sk, start, stop,
             max(stop) OVER (PARTITION BY employee_sk, container_start ORDER BY start, stop ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
           FROM a),
s_flag AS (SELECT employee_sk, count(*) FILTER (WHERE start < prev) AS overlapping, count(*) FILTER (WHERE stop < start) AS reversed
           FROM s_prev GROUP BY employee_sk),
a_flag AS (SELECT employee_sk, count(*) FILTER (WHERE start < prev) AS overlapping, count(*) FILTER (WHERE stop < start) AS reversed
           FROM a_prev GROUP BY employee_sk),
both_ AS (
  SELECT 'schedule' AS source, employee_sk, coalesce(r.repeated, 0) AS repeated, coalesce(f.overlapping, 0) AS overlapping, coalesce(f.reversed, 0) AS reversed
  FROM s_flag f FULL JOIN s_rep r USING (employee_sk)
  UNION ALL
  SELECT 'actual', employee_sk, coalesce(r.repeated, 0), coalesce(f.overlapping, 0), coalesce(f.reversed, 0)
  FROM a_flag f FULL JOIN a_rep r USING (employee_sk)
)
SELECT source, employee_sk, CAST(repeated AS BIGINT) AS repeated, CAST(overlapping AS BIGINT) AS overlapping, CAST(reversed AS BIGINT) AS reversed
FROM both_ WHERE repeated > 0 OR overlapping > 0 OR reversed > 0
