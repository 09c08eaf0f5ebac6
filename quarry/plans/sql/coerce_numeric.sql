-- Count columns read as text and parsed as numbers.
SELECT site_id, try_cast(trim(CarCount::VARCHAR) AS DOUBLE) AS CarCount, try_cast(trim(BikeCount::VARCHAR) AS DOUBLE) AS BikeCount,
       try_cast(trim(BusCount::VARCHAR) AS DOUBLE) AS BusCount, try_cast(trim(TruckCount::VARCHAR) AS DOUBLE) AS TruckCount,
       try_cast(trim(Total::VARCHAR) AS DOUBLE) AS Total
FROM traffic_counts
