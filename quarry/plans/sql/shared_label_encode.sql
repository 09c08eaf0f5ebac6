-- Shared airport and city-market dictionaries fitted on months 1-4.
WITH a AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "C") - 1)::BIGINT AS code FROM (
  SELECT DISTINCT OriginAirportID::VARCHAR AS v FROM flights WHERE Month BETWEEN 1 AND 4 AND OriginAirportID IS NOT NULL
  UNION SELECT DISTINCT DestAirportID::VARCHAR FROM flights WHERE Month BETWEEN 1 AND 4 AND DestAirportID IS NOT NULL)),
m AS (SELECT v, (row_number() OVER (ORDER BY v COLLATE "C") - 1)::BIGINT AS code FROM (
  SELECT DISTINCT OriginCityMarketID::VARCHAR AS v FROM flights WHERE Month BETWEEN 1 AND 4 AND OriginCityMarketID IS NOT NULL
  UNION SELECT DISTINCT DestCityMarketID::VARCHAR FROM flights WHERE Month BETWEEN 1 AND 4 AND DestCityMarketID IS NOT NULL))
SELECT f.OriginAirportID, f.DestAirportID, coalesce(oa.code, -1) AS origin_airport_code, coalesce(da.code, -1) AS dest_airport_code,
       coalesce(om.code, -1) AS origin_market_code, coalesce(dm.code, -1) AS dest_market_code
FROM flights f
LEFT JOIN a oa ON f.OriginAirportID::VARCHAR = oa.v LEFT JOIN a da ON f.DestAirportID::VARCHAR = da.v
LEFT JOIN m om ON f.OriginCityMarketID::VARCHAR = om.v LEFT JOIN m dm ON f.DestCityMarketID::VARCHAR = dm.v
