-- Class counts of the crash type and the cancelled flag.
WITH c AS (
  SELECT 'crashes' AS dataset, crash_type AS class_value, count(*)::BIGINT AS cnt FROM crashes WHERE crash_type IS NOT NULL GROUP BY crash_type
  UNION ALL SELECT 'flights', (CASE WHEN lower(strip_accents(trim(Cancelled))) IN ('true','verdadeiro','sim','yes','y') THEN 1 WHEN isfinite(try_cast(lower(strip_accents(trim(Cancelled))) AS DOUBLE)) AND abs(try_cast(lower(strip_accents(trim(Cancelled))) AS DOUBLE)) >= 1 THEN 1 ELSE 0 END)::VARCHAR, count(*)::BIGINT FROM flights GROUP BY 2)
SELECT dataset, class_value, cnt,
  row_number() OVER (PARTITION BY dataset ORDER BY cnt ASC, class_value COLLATE "C" ASC) = 1 AS is_minority,
  row_number() OVER (PARTITION BY dataset ORDER BY cnt DESC, class_value COLLATE "C" ASC) = 1 AS is_majority,
  (min(cnt) OVER (PARTITION BY dataset))::DOUBLE / max(cnt) OVER (PARTITION BY dataset) AS ratio
FROM c
