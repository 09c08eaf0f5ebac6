-- Absolute pairwise-complete Pearson correlation of numeric flight columns.
SELECT 'CRSDepTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSDepTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDelay' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'AirTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'Distance' AS col_b, CASE WHEN count(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Distance' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'Year' AS col_b, CASE WHEN count(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Year' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'Quarter' AS col_b, CASE WHEN count(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Quarter' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'Month' AS col_b, CASE WHEN count(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Month' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayofMonth' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DayOfWeek' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportID' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginStateFips' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'OriginWac' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportID' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestCityMarketID' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestStateFips' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DestWac' AS col_b, CASE WHEN count(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DestWac' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepDel15' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiOut' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOff' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'WheelsOn' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'TaxiIn' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'CRSArrTime' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDelay' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrDel15' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) THEN 1.0 END AS r FROM flights
UNION ALL SELECT 'DistanceGroup' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'CRSDepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END*CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DepTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END*CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DepDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END*CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DepDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END*CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'ArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END*CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'ArrDelayMinutes' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END*CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'AirTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END*CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'CRSElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END*CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'ActualElapsedTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END*CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'Distance' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END*CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'Year' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END*CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'Quarter' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END*CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'Month' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END*CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DayofMonth' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END*CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DayOfWeek' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END*CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DOT_ID_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'Flight_Number_Marketing_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DOT_ID_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END*CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'Flight_Number_Operating_Airline' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END*CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'OriginAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END*CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'OriginAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END*CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'OriginCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END*CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'OriginStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END*CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'OriginWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END*CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DestAirportID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END*CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DestAirportSeqID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END*CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DestCityMarketID' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END*CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DestStateFips' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END*CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DestWac' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END*CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DepDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END*CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DepartureDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END*CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'TaxiOut' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END*CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'WheelsOff' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END*CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'WheelsOn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END*CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'TaxiIn' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END*CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'CRSArrTime' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END*CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'ArrDelay' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END*CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'ArrDel15' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END*CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'ArrivalDelayGroups' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END*CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DistanceGroup' AS col_b, CASE WHEN count(*) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL AND CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END IS NOT NULL) AND var_pop(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) > 1e-10 * avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END*CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) FILTER (WHERE CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END IS NOT NULL) THEN least(abs(corr(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)), 1.0) END AS r FROM flights
UNION ALL SELECT 'DivAirportLandings' AS col_a, 'DivAirportLandings' AS col_b, CASE WHEN count(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) >= 2 AND var_pop(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) > 1e-12 * avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END*CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) THEN 1.0 END AS r FROM flights
