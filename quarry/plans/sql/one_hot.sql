-- One flag per weather value seen in training crashes, long form.
WITH cats AS (SELECT DISTINCT weather_condition AS category FROM crashes
  WHERE try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p') < TIMESTAMP '2022-01-01' AND weather_condition IS NOT NULL)
SELECT c.crash_record_id, cats.category, coalesce(c.weather_condition = cats.category, FALSE) AS is_set
FROM crashes c, cats
