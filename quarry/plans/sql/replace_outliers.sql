-- Delay and taxi values outside the interquartile bounds replaced by the median.
WITH b AS (SELECT quantile_cont(DepDelay, 0.25) - 1.5 * (quantile_cont(DepDelay, 0.75) - quantile_cont(DepDelay, 0.25)) AS DepDelay_lo, quantile_cont(DepDelay, 0.75) + 1.5 * (quantile_cont(DepDelay, 0.75) - quantile_cont(DepDelay, 0.25)) AS DepDelay_hi, quantile_cont(DepDelay, 0.5) AS DepDelay_med, quantile_cont(TaxiOut, 0.25) - 1.5 * (quantile_cont(TaxiOut, 0.75) - quantile_cont(TaxiOut, 0.25)) AS TaxiOut_lo, quantile_cont(TaxiOut, 0.75) + 1.5 * (quantile_cont(TaxiOut, 0.75) - quantile_cont(TaxiOut, 0.25)) AS TaxiOut_hi, quantile_cont(TaxiOut, 0.5) AS TaxiOut_med, quantile_cont(TaxiIn, 0.25) - 1.5 * (quantile_cont(TaxiIn, 0.75) - quantile_cont(TaxiIn, 0.25)) AS TaxiIn_lo, quantile_cont(TaxiIn, 0.75) + 1.5 * (quantile_cont(TaxiIn, 0.75) - quantile_cont(TaxiIn, 0.25)) AS TaxiIn_hi, quantile_cont(TaxiIn, 0.5) AS TaxiIn_med, quantile_cont(AirTime, 0.25) - 1.5 * (quantile_cont(AirTime, 0.75) - quantile_cont(AirTime, 0.25)) AS AirTime_lo, quantile_cont(AirTime, 0.75) + 1.5 * (quantile_cont(AirTime, 0.75) - quantile_cont(AirTime, 0.25)) AS AirTime_hi, quantile_cont(AirTime, 0.5) AS AirTime_med FROM flights)
SELECT CASE WHEN DepDelay < DepDelay_lo OR DepDelay > DepDelay_hi THEN DepDelay_med ELSE DepDelay END AS DepDelay, CASE WHEN TaxiOut < TaxiOut_lo OR TaxiOut > TaxiOut_hi THEN TaxiOut_med ELSE TaxiOut END AS TaxiOut, CASE WHEN TaxiIn < TaxiIn_lo OR TaxiIn > TaxiIn_hi THEN TaxiIn_med ELSE TaxiIn END AS TaxiIn, CASE WHEN AirTime < AirTime_lo OR AirTime > AirTime_hi THEN AirTime_med ELSE AirTime END AS AirTime FROM flights, b
