-- Flights per origin census region and coast.
SELECT
  CASE WHEN OriginState IN ('CT','ME','MA','NH','RI','VT','NJ','NY','PA') THEN 'Northeast'
       WHEN OriginState IN ('IL','IN','MI','OH','WI','IA','KS','MN','MO','NE','ND','SD') THEN 'Midwest'
       WHEN OriginState IN ('DE','FL','GA','MD','NC','SC','VA','WV','AL','KY','MS','TN','AR','LA','OK','TX') THEN 'South'
       WHEN OriginState IN ('AZ','CO','ID','MT','NV','NM','UT','WY','AK','CA','HI','OR','WA') THEN 'West'
       WHEN OriginState IN ('PR','VI','TT') THEN 'Territory' ELSE 'Other' END AS origin_region,
  CASE WHEN OriginState IN ('ME','NH','MA','RI','CT','NY','NJ','DE','MD','VA','NC','SC','GA','FL') THEN 'East Coast'
       WHEN OriginState IN ('WA','OR','CA','AK','HI') THEN 'West Coast' ELSE 'Interior' END AS origin_coast,
  count(*)::BIGINT AS flights
FROM flights GROUP BY ALL
