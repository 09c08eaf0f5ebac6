-- Flights within the interquartile bounds of every delay and taxi column.
WITH b AS (SELECT quantile_cont(DepDelay, 0.25) - 1.5 * (quantile_cont(DepDelay, 0.75) - quantile_cont(DepDelay, 0.25)) AS DepDelay_lo, quantile_cont(DepDelay, 0.75) + 1.5 * (quantile_cont(DepDelay, 0.75) - quantile_cont(DepDelay, 0.25)) AS DepDelay_hi, quantile_cont(DepDelay, 0.5) AS DepDelay_med, quantile_cont(TaxiOut, 0.25) - 1.5 * (quantile_cont(TaxiOut, 0.75) - quantile_cont(TaxiOut, 0.25)) AS TaxiOut_lo, quantile_cont(TaxiOut, 0.75) + 1.5 * (quantile_cont(TaxiOut, 0.75) - quantile_cont(TaxiOut, 0.25)) AS TaxiOut_hi, quantile_cont(TaxiOut, 0.5) AS TaxiOut_med, quantile_cont(TaxiIn, 0.25) - 1.5 * (quantile_cont(TaxiIn, 0.75) - quantile_cont(TaxiIn, 0.25)) AS TaxiIn_lo, quantile_cont(TaxiIn, 0.75) + 1.5 * (quantile_cont(TaxiIn, 0.75) - quantile_cont(TaxiIn, 0.25)) AS TaxiIn_hi, quantile_cont(TaxiIn, 0.5) AS TaxiIn_med, quantile_cont(AirTime, 0.25) - 1.5 * (quantile_cont(AirTime, 0.75) - quantile_cont(AirTime, 0.25)) AS AirTime_lo, quantile_cont(AirTime, 0.75) + 1.5 * (quantile_cont(AirTime, 0.75) - quantile_cont(AirTime, 0.25)) AS AirTime_hi, quantile_cont(AirTime, 0.5) AS AirTime_med FROM flights)
SELECT DepDelay, TaxiOut, TaxiIn, AirTime FROM flights, b WHERE (DepDelay IS NULL OR (DepDelay >= DepDelay_lo AND DepDelay <= DepDelay_hi)) AND (TaxiOut IS NULL OR (TaxiOut >= TaxiOut_lo AND TaxiOut <= TaxiOut_hi)) AND (TaxiIn IS NULL OR (TaxiIn >= TaxiIn_lo AND TaxiIn <= TaxiIn_hi)) AND (AirTime IS NULL OR (AirTime >= AirTime_lo AND AirTime <= AirTime_hi))
