-- Tail number and operating airline codes in string order, fitted on months 1-4.
WITH tail AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "C") - 1)::BIGINT AS code FROM (SELECT DISTINCT Tail_Number AS v FROM flights WHERE Month BETWEEN 1 AND 4 AND Tail_Number IS NOT NULL)),
op AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "C") - 1)::BIGINT AS code FROM (SELECT DISTINCT Operating_Airline AS v FROM flights WHERE Month BETWEEN 1 AND 4 AND Operating_Airline IS NOT NULL))
SELECT f.Month, f.Tail_Number, f.Operating_Airline, coalesce(tail.code, -1) AS tail_code, coalesce(op.code, -1) AS operating_code
FROM flights f LEFT JOIN tail ON f.Tail_Number = tail.v LEFT JOIN op ON f.Operating_Airline = op.v
