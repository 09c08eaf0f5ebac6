-- The 19 nearest training crashes (Manhattan) of each test crash on the standardised pair.
WITH s AS (
WITH pair AS (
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
), st AS (SELECT avg(num_units) AS num_units_m, stddev_pop(num_units) AS num_units_s, avg(crash_hour) AS crash_hour_m, stddev_pop(crash_hour) AS crash_hour_s, avg(crash_day_of_week) AS crash_day_of_week_m, stddev_pop(crash_day_of_week) AS crash_day_of_week_s, avg(crash_month) AS crash_month_m, stddev_pop(crash_month) AS crash_month_s, avg(damage) AS damage_m, stddev_pop(damage) AS damage_s, avg(lighting) AS lighting_m, stddev_pop(lighting) AS lighting_s FROM pair WHERE split = 'train')
SELECT crash_record_id, CASE WHEN num_units_s = 0 THEN 0.0 ELSE (num_units - num_units_m) / num_units_s END AS num_units, CASE WHEN crash_hour_s = 0 THEN 0.0 ELSE (crash_hour - crash_hour_m) / crash_hour_s END AS crash_hour, CASE WHEN crash_day_of_week_s = 0 THEN 0.0 ELSE (crash_day_of_week - crash_day_of_week_m) / crash_day_of_week_s END AS crash_day_of_week, CASE WHEN crash_month_s = 0 THEN 0.0 ELSE (crash_month - crash_month_m) / crash_month_s END AS crash_month, CASE WHEN damage_s = 0 THEN 0.0 ELSE (damage - damage_m) / damage_s END AS damage, CASE WHEN lighting_s = 0 THEN 0.0 ELSE (lighting - lighting_m) / lighting_s END AS lighting, target, split FROM pair, st
), d AS (
  SELECT q.crash_record_id AS test_id, r.crash_record_id AS train_id,
    abs(q.num_units - r.num_units) + abs(q.crash_hour - r.crash_hour) + abs(q.crash_day_of_week - r.crash_day_of_week)
    + abs(q.crash_month - r.crash_month) + abs(q.damage - r.damage) + abs(q.lighting - r.lighting) AS distance
  FROM s q JOIN s r ON q.split = 'test' AND r.split = 'train'
), k AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY round(distance, 9), train_id) AS rk FROM d)
SELECT test_id, train_id, distance, rk::INTEGER AS rank FROM k WHERE rk <= 19
