-- The prepared crash pair: distinct dated crashes with six features, split 70/30 in time.
WITH d AS (SELECT DISTINCT ON (crash_record_id) * FROM crashes),
f AS (
  SELECT crash_record_id, try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p') AS crash_ts,
    num_units::DOUBLE AS num_units, crash_hour::DOUBLE AS crash_hour, crash_day_of_week::DOUBLE AS crash_day_of_week, crash_month::DOUBLE AS crash_month,
    (CASE upper(trim(damage)) WHEN '$500 OR LESS' THEN 1 WHEN '$501 - $1,500' THEN 2 WHEN 'OVER $1,500' THEN 3 END)::DOUBLE AS damage,
    (CASE upper(trim(lighting_condition)) WHEN 'DAYLIGHT' THEN 1 WHEN 'DAWN' THEN 2 WHEN 'DUSK' THEN 3 WHEN 'DARKNESS, LIGHTED ROAD' THEN 4 WHEN 'DARKNESS' THEN 5 END)::DOUBLE AS lighting,
    (CASE upper(trim(crash_type)) WHEN 'NO INJURY / DRIVE AWAY' THEN 0 WHEN 'INJURY AND / OR TOW DUE TO CRASH' THEN 1 END)::INTEGER AS target
  FROM d),
k AS (SELECT * FROM f WHERE crash_ts IS NOT NULL AND target IS NOT NULL AND num_units IS NOT NULL AND crash_hour IS NOT NULL
      AND crash_day_of_week IS NOT NULL AND crash_month IS NOT NULL AND damage IS NOT NULL AND lighting IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY crash_ts, crash_record_id) - 1 AS pos, count(*) OVER () AS n FROM k)
SELECT crash_record_id, crash_ts, num_units, crash_hour, crash_day_of_week, crash_month, damage, lighting, target,
       CASE WHEN pos < floor(0.7 * n) THEN 'train' ELSE 'test' END AS split
FROM r
