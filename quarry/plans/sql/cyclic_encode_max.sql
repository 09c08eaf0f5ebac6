-- Sine and cosine of hour, weekday and month over their training maxima.
WITH m AS (
  SELECT max(crash_hour) AS mh, max(crash_day_of_week) AS md, max(crash_month) AS mm FROM crashes
  WHERE try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p') < TIMESTAMP '2022-01-01')
SELECT crash_record_id,
  CASE WHEN mh = 0 THEN 0.0 ELSE round(sin(2*pi()*crash_hour/mh), 6) END AS crash_hour_sin,
  CASE WHEN mh = 0 THEN 1.0 ELSE round(cos(2*pi()*crash_hour/mh), 6) END AS crash_hour_cos,
  CASE WHEN md = 0 THEN 0.0 ELSE round(sin(2*pi()*crash_day_of_week/md), 6) END AS crash_day_of_week_sin,
  CASE WHEN md = 0 THEN 1.0 ELSE round(cos(2*pi()*crash_day_of_week/md), 6) END AS crash_day_of_week_cos,
  CASE WHEN mm = 0 THEN 0.0 ELSE round(sin(2*pi()*crash_month/mm), 6) END AS crash_month_sin,
  CASE WHEN mm = 0 THEN 1.0 ELSE round(cos(2*pi()*crash_month/mm), 6) END AS crash_month_cos
FROM crashes, m
