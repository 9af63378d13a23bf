-- Perspective in document order per code, and its last default state.
WITH p AS (
  SELECT code, perspective_sk FROM (
    SELECT code, perspective_sk, row_number() OVER (PARTITION BY code ORDER BY perspective_pos, perspective_sk) AS rn
    FROM perspective_states WHERE code IS NOT NULL) WHERE rn = 1
),
d AS (
  SELECT perspective_sk, state_sk AS default_state_sk FROM (
    SELECT perspective_sk, state_sk, row_number() OVER (PARTITION BY perspective_sk ORDER BY state_pos DESC, state_sk DESC) AS rn
    FROM perspective_states WHERE is_default) WHERE rn = 1
)
SELECT p.code, p.perspective_sk, d.default_state_sk, d.default_state_sk IS NOT NULL AS runnable
FROM p LEFT JOIN d USING (perspective_sk)
