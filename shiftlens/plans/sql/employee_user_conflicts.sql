-- Employees without exactly one active user carrying a usable external id.
WITH u AS (
  SELECT employee_sk, count(*) AS active_users,
         count(DISTINCT nullif(regexp_replace(external_id, '^\s+|\s+$', '', 'g'), '')) AS usable_ids
  FROM wfm_users WHERE active AND employee_sk IS NOT NULL GROUP BY employee_sk
),
j AS (
  SELECT e.employee_sk, CAST(coalesce(u.active_users, 0) AS BIGINT) AS active_users,
         CAST(coalesce(u.usable_ids, 0) AS BIGINT) AS usable_ids
  FROM (SELECT DISTINCT employee_sk FROM employees WHERE employee_sk IS NOT NULL) e LEFT JOIN u USING (employee_sk)
)
SELECT *, CASE WHEN active_users = 0 THEN 'no_user' WHEN active_users > 1 THEN 'several_users'
               WHEN usable_ids = 0 THEN 'no_external_id' END AS issue
FROM j WHERE active_users <> 1 OR usable_ids = 0
