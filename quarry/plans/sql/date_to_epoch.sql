-- Crash times as epoch seconds, flight dates as epoch days.
SELECT 'crashes' AS source, crash_date AS date_text,
       epoch(try_strptime(trim(crash_date), '%m/%d/%Y %I:%M:%S %p'))::BIGINT AS crash_epoch, NULL::INTEGER AS flight_day
FROM crashes
UNION ALL
SELECT 'flights', FlightDate, NULL::BIGINT,
       (coalesce(try_strptime(trim(FlightDate), '%d-%m-%Y'), try_strptime(trim(FlightDate), '%d/%m/%Y'))::DATE - DATE '1970-01-01')::INTEGER
FROM flights
