-- Calendar group labels of flights and crashes.
SELECT 'flights' AS source,
  CASE WHEN Month BETWEEN 1 AND 12 THEN 'Q' || ceil(Month / 3)::INTEGER::VARCHAR END AS quarter,
  CASE WHEN Month BETWEEN 1 AND 6 THEN 'S1' WHEN Month BETWEEN 7 AND 12 THEN 'S2' END AS semester,
  CASE WHEN DayofMonth <= 7 THEN 'W1' WHEN DayofMonth <= 14 THEN 'W2' WHEN DayofMonth <= 21 THEN 'W3' WHEN DayofMonth IS NOT NULL THEN 'W4' END AS week_of_month,
  CASE WHEN DayofMonth <= 10 THEN 'early' WHEN DayofMonth <= 20 THEN 'mid' WHEN DayofMonth IS NOT NULL THEN 'late' END AS month_part,
  CASE WHEN DayOfWeek IS NULL THEN NULL ELSE DayOfWeek IN (6, 7) END AS weekend,
  CASE WHEN DayOfWeek IS NULL THEN NULL WHEN DayOfWeek BETWEEN 1 AND 7 THEN ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][DayOfWeek] ELSE 'Unknown' END AS day_name,
  NULL::VARCHAR AS day_period, NULL::VARCHAR AS rush_class
FROM flights
UNION ALL
SELECT 'crashes', NULL, NULL, NULL, NULL, NULL::BOOLEAN, NULL,
  CASE WHEN crash_hour >= 0 AND crash_hour < 6 THEN 'night' WHEN crash_hour >= 6 AND crash_hour < 12 THEN 'morning'
       WHEN crash_hour >= 12 AND crash_hour < 18 THEN 'afternoon' WHEN crash_hour >= 18 AND crash_hour < 24 THEN 'evening' END,
  CASE WHEN crash_hour IS NULL THEN NULL WHEN (crash_hour >= 7 AND crash_hour < 9) OR (crash_hour >= 17 AND crash_hour < 19) THEN 'rush'
       WHEN crash_hour >= 9 AND crash_hour < 17 THEN 'work' ELSE 'off_peak' END
FROM crashes
