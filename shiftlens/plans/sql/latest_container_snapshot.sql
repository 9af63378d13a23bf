-- Newest snapshot per container of both feeds with superseded row counts.
WITH src AS (
  SELECT 'actual' AS source, employee_sk, container_start, container_stop, fetched_at FROM actual_spans
  UNION ALL
  SELECT 'adherence', employee_sk, container_start, container_stop, fetched_at FROM adherence_spans
),
m AS (SELECT source, employee_sk, container_start, max(fetched_at) AS latest_fetched_at,
             count(DISTINCT fetched_at) AS snapshots, count(*) AS n FROM src GROUP BY ALL)
SELECT m.source, m.employee_sk, m.container_start, m.latest_fetched_at,
       (SELECT max(container_stop) FROM src s WHERE s.source = m.source AND s.employee_sk = m.employee_sk
          AND s.container_start = m.container_start AND s.fetched_at = m.latest_fetched_at) AS latest_stop,
       CAST(m.snapshots AS BIGINT) AS snapshots,
       CAST((SELECT count(*) FROM src s WHERE s.source = m.source AND s.employee_sk = m.employee_sk
          AND s.container_start = m.container_start AND s.fetched_at = m.latest_fetched_at) AS BIGINT) AS latest_rows,
       CAST(m.n - (SELECT count(*) FROM src s WHERE s.source = m.source AND s.employee_sk = m.employee_sk
          AND s.container_start = m.container_start AND s.fetched_at = m.latest_fetched_at) AS BIGINT) AS superseded_rows
FROM m
