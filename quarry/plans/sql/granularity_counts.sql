-- Crash counts per level of the date hierarchy and of two properties.
WITH p AS (SELECT try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p') AS ts, first_crash_type, prim_contributory_cause FROM crashes),
l AS (
  SELECT 'year' AS level, strftime(ts, '%Y') AS value FROM p
  UNION ALL SELECT 'quarter', strftime(ts, '%Y') || '-Q' || quarter(ts)::VARCHAR FROM p
  UNION ALL SELECT 'month', strftime(ts, '%Y-%m') FROM p
  UNION ALL SELECT 'day', strftime(ts, '%Y-%m-%d') FROM p
  UNION ALL SELECT 'first_crash_type', first_crash_type FROM p
  UNION ALL SELECT 'prim_contributory_cause', prim_contributory_cause FROM p)
SELECT level, value, count(*)::BIGINT AS cnt FROM l GROUP BY level, value
