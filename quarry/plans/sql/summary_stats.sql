-- Summary of every numeric flight column.
SELECT 'CRSDepTime' AS column_name, count(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) AS std, min(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(CRSDepTime::DOUBLE) THEN NULL ELSE CRSDepTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DepTime' AS column_name, count(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) AS std, min(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DepTime::DOUBLE) THEN NULL ELSE DepTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DepDelayMinutes' AS column_name, count(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) AS std, min(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DepDelayMinutes::DOUBLE) THEN NULL ELSE DepDelayMinutes::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DepDelay' AS column_name, count(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) AS std, min(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DepDelay::DOUBLE) THEN NULL ELSE DepDelay::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'ArrTime' AS column_name, count(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) AS std, min(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(ArrTime::DOUBLE) THEN NULL ELSE ArrTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'ArrDelayMinutes' AS column_name, count(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) AS std, min(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(ArrDelayMinutes::DOUBLE) THEN NULL ELSE ArrDelayMinutes::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'AirTime' AS column_name, count(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) AS std, min(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(AirTime::DOUBLE) THEN NULL ELSE AirTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'CRSElapsedTime' AS column_name, count(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) AS std, min(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(CRSElapsedTime::DOUBLE) THEN NULL ELSE CRSElapsedTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'ActualElapsedTime' AS column_name, count(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) AS std, min(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(ActualElapsedTime::DOUBLE) THEN NULL ELSE ActualElapsedTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'Distance' AS column_name, count(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) AS std, min(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(Distance::DOUBLE) THEN NULL ELSE Distance::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'Year' AS column_name, count(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) AS std, min(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(Year::DOUBLE) THEN NULL ELSE Year::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'Quarter' AS column_name, count(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) AS std, min(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(Quarter::DOUBLE) THEN NULL ELSE Quarter::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'Month' AS column_name, count(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) AS std, min(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(Month::DOUBLE) THEN NULL ELSE Month::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DayofMonth' AS column_name, count(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) AS std, min(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DayofMonth::DOUBLE) THEN NULL ELSE DayofMonth::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DayOfWeek' AS column_name, count(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) AS std, min(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DayOfWeek::DOUBLE) THEN NULL ELSE DayOfWeek::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DOT_ID_Marketing_Airline' AS column_name, count(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) AS std, min(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DOT_ID_Marketing_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Marketing_Airline::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'Flight_Number_Marketing_Airline' AS column_name, count(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) AS std, min(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(Flight_Number_Marketing_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Marketing_Airline::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DOT_ID_Operating_Airline' AS column_name, count(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) AS std, min(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DOT_ID_Operating_Airline::DOUBLE) THEN NULL ELSE DOT_ID_Operating_Airline::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'Flight_Number_Operating_Airline' AS column_name, count(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) AS std, min(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(Flight_Number_Operating_Airline::DOUBLE) THEN NULL ELSE Flight_Number_Operating_Airline::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'OriginAirportID' AS column_name, count(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) AS std, min(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(OriginAirportID::DOUBLE) THEN NULL ELSE OriginAirportID::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'OriginAirportSeqID' AS column_name, count(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) AS std, min(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(OriginAirportSeqID::DOUBLE) THEN NULL ELSE OriginAirportSeqID::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'OriginCityMarketID' AS column_name, count(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) AS std, min(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(OriginCityMarketID::DOUBLE) THEN NULL ELSE OriginCityMarketID::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'OriginStateFips' AS column_name, count(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) AS std, min(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(OriginStateFips::DOUBLE) THEN NULL ELSE OriginStateFips::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'OriginWac' AS column_name, count(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) AS std, min(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(OriginWac::DOUBLE) THEN NULL ELSE OriginWac::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DestAirportID' AS column_name, count(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) AS std, min(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DestAirportID::DOUBLE) THEN NULL ELSE DestAirportID::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DestAirportSeqID' AS column_name, count(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) AS std, min(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DestAirportSeqID::DOUBLE) THEN NULL ELSE DestAirportSeqID::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DestCityMarketID' AS column_name, count(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) AS std, min(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DestCityMarketID::DOUBLE) THEN NULL ELSE DestCityMarketID::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DestStateFips' AS column_name, count(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) AS std, min(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DestStateFips::DOUBLE) THEN NULL ELSE DestStateFips::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DestWac' AS column_name, count(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) AS std, min(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DestWac::DOUBLE) THEN NULL ELSE DestWac::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DepDel15' AS column_name, count(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) AS std, min(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DepDel15::DOUBLE) THEN NULL ELSE DepDel15::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DepartureDelayGroups' AS column_name, count(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) AS std, min(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DepartureDelayGroups::DOUBLE) THEN NULL ELSE DepartureDelayGroups::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'TaxiOut' AS column_name, count(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) AS std, min(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(TaxiOut::DOUBLE) THEN NULL ELSE TaxiOut::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'WheelsOff' AS column_name, count(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) AS std, min(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(WheelsOff::DOUBLE) THEN NULL ELSE WheelsOff::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'WheelsOn' AS column_name, count(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) AS std, min(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(WheelsOn::DOUBLE) THEN NULL ELSE WheelsOn::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'TaxiIn' AS column_name, count(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) AS std, min(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(TaxiIn::DOUBLE) THEN NULL ELSE TaxiIn::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'CRSArrTime' AS column_name, count(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) AS std, min(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(CRSArrTime::DOUBLE) THEN NULL ELSE CRSArrTime::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'ArrDelay' AS column_name, count(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) AS std, min(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(ArrDelay::DOUBLE) THEN NULL ELSE ArrDelay::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'ArrDel15' AS column_name, count(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) AS std, min(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(ArrDel15::DOUBLE) THEN NULL ELSE ArrDel15::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'ArrivalDelayGroups' AS column_name, count(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) AS std, min(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(ArrivalDelayGroups::DOUBLE) THEN NULL ELSE ArrivalDelayGroups::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DistanceGroup' AS column_name, count(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) AS std, min(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DistanceGroup::DOUBLE) THEN NULL ELSE DistanceGroup::DOUBLE END) AS max FROM flights
UNION ALL SELECT 'DivAirportLandings' AS column_name, count(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END)::BIGINT AS cnt, avg(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) AS mean, stddev_samp(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) AS std, min(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) AS min, quantile_cont(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, 0.5) AS median, quantile_cont(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END, 0.75) AS q3, max(CASE WHEN isnan(DivAirportLandings::DOUBLE) THEN NULL ELSE DivAirportLandings::DOUBLE END) AS max FROM flights
