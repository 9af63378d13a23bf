-- CORE perspective schedule spans overlapping 2026-03-09 to 2026-03-16.
WITH p AS (
  SELECT perspective_sk FROM (
    SELECT perspective_sk, row_number() OVER (ORDER BY perspective_pos, perspective_sk) AS rn
    FROM perspective_states WHERE code = 'CORE') WHERE rn = 1
)
SELECT s.* FROM schedule_spans s JOIN p USING (perspective_sk)
WHERE s.start < TIMESTAMP '2026-03-16 00:00:00' AND s.stop > TIMESTAMP '2026-03-09 00:00:00'
