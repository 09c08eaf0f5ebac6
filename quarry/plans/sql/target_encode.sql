-- First crash type replaced by its training share of injury crashes.
WITH train AS (
  SELECT first_crash_type, avg((crash_type = 'INJURY AND / OR TOW DUE TO CRASH')::INTEGER) AS s FROM crashes
  WHERE try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p') < TIMESTAMP '2022-01-01' AND crash_type IS NOT NULL AND first_crash_type IS NOT NULL
  GROUP BY first_crash_type)
SELECT c.crash_record_id, c.first_crash_type, round_even(t.s, 2) AS first_crash_type_share
FROM crashes c LEFT JOIN train t USING (first_crash_type)
