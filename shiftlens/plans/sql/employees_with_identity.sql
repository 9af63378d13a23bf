-- Current employee version, lowest active user and both agent identities.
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
