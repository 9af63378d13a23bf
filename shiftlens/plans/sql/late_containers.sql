-- Containers per feed and date: late newest snapshots, partial-only days, last fetch.
WITH src AS (
  SELECT 'actual' AS source, employee_sk, container_start, container_stop, fetched_at FROM actual_spans
  UNION ALL
  SELECT 'adherence', employee_sk, container_start, container_stop, fetched_at FROM adherence_spans
),
m AS (SELECT source, employee_sk, container_start, max(fetched_at) AS f FROM src GROUP BY ALL),
l AS (SELECT m.source, m.employee_sk, m.container_start, m.f, max(s.container_stop) AS stop
      FROM m JOIN src s ON s.source = m.source AND s.employee_sk = m.employee_sk AND s.container_start = m.container_start AND s.fetched_at = m.f
      GROUP BY ALL)
SELECT source, CAST(container_start AS DATE) AS container_date, CAST(count(*) AS BIGINT) AS containers,
       CAST(count(*) FILTER (WHERE f > container_start + INTERVAL 2 DAY) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE stop < container_start + INTERVAL 86399 SECOND) AS BIGINT) AS partial_only,
       max(f) AS last_fetch
FROM l GROUP BY ALL
