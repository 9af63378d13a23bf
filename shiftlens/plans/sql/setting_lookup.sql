-- Smallest trimmed value per wanted setting name, '0' by default, and the identity mode.
WITH names(name) AS (VALUES ('via_deployment'), ('use_alerts'), ('grace_minutes'), ('frequency_minutes'), ('campaign')),
v AS (SELECT name, min(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS value FROM app_settings WHERE value IS NOT NULL GROUP BY name)
SELECT n.name, coalesce(v.value, '0') AS value,
       CASE WHEN n.name = 'via_deployment' THEN CASE WHEN coalesce(v.value, '0') = '0' THEN 'site' ELSE 'external' END END AS identity_mode
FROM names n LEFT JOIN v USING (name)
