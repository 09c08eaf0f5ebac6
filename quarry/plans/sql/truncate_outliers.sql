-- Delay and taxi values clamped to mean +- 2 sample standard deviations.
WITH b AS (SELECT avg(DepDelay) - 2 * stddev_samp(DepDelay) AS DepDelay_lo, avg(DepDelay) + 2 * stddev_samp(DepDelay) AS DepDelay_hi, avg(TaxiOut) - 2 * stddev_samp(TaxiOut) AS TaxiOut_lo, avg(TaxiOut) + 2 * stddev_samp(TaxiOut) AS TaxiOut_hi, avg(TaxiIn) - 2 * stddev_samp(TaxiIn) AS TaxiIn_lo, avg(TaxiIn) + 2 * stddev_samp(TaxiIn) AS TaxiIn_hi, avg(AirTime) - 2 * stddev_samp(AirTime) AS AirTime_lo, avg(AirTime) + 2 * stddev_samp(AirTime) AS AirTime_hi FROM flights)
SELECT CASE WHEN DepDelay < DepDelay_lo THEN DepDelay_lo WHEN DepDelay > DepDelay_hi THEN DepDelay_hi ELSE DepDelay END AS DepDelay, CASE WHEN TaxiOut < TaxiOut_lo THEN TaxiOut_lo WHEN TaxiOut > TaxiOut_hi THEN TaxiOut_hi ELSE TaxiOut END AS TaxiOut, CASE WHEN TaxiIn < TaxiIn_lo THEN TaxiIn_lo WHEN TaxiIn > TaxiIn_hi THEN TaxiIn_hi ELSE TaxiIn END AS TaxiIn, CASE WHEN AirTime < AirTime_lo THEN AirTime_lo WHEN AirTime > AirTime_hi THEN AirTime_hi ELSE AirTime END AS AirTime FROM flights, b
