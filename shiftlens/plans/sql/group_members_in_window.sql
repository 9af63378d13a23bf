-- Members of the CORE supergroup's groups within two days of each calendar date.
WITH g AS (SELECT DISTINCT group_sk FROM supergroups WHERE code = 'CORE' AND group_sk IS NOT NULL),
d AS (SELECT CAST(x AS DATE) AS run_date FROM range(DATE '2026-03-02', DATE '2026-04-06', INTERVAL 1 DAY) r(x))
SELECT DISTINCT d.run_date, m.employee_sk
FROM group_memberships m JOIN g USING (group_sk) JOIN d
  ON m.from_date <= d.run_date + INTERVAL 2 DAY AND (m.to_date IS NULL OR m.to_date >= d.run_date - INTERVAL 2 DAY)
WHERE m.from_date IS NOT NULL AND (m.to_date IS NULL OR m.from_date <= m.to_date)
