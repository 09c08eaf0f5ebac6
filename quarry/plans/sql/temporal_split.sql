-- First 70% of distinct dated crashes by time train, the rest test.
WITH d AS (SELECT crash_record_id, any_value(try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p')) AS crash_ts FROM crashes GROUP BY crash_record_id),
k AS (SELECT * FROM d WHERE crash_ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY crash_ts, crash_record_id) - 1 AS pos, count(*) OVER () AS n FROM k)
SELECT crash_record_id, crash_ts, CASE WHEN pos < floor(0.7 * n) THEN 'train' ELSE 'test' END AS split FROM r
