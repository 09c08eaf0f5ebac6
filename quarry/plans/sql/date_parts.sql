-- Calendar parts of every crash date.
WITH p AS (SELECT crash_record_id, try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p') AS crash_ts FROM crashes)
SELECT crash_record_id, crash_ts, year(crash_ts)::INTEGER AS crash_date_year, quarter(crash_ts)::INTEGER AS crash_date_quarter,
       month(crash_ts)::INTEGER AS crash_date_month, day(crash_ts)::INTEGER AS crash_date_day
FROM p
