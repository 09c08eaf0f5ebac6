-- Missing cells (null, NaN or UNKNOWN) per column.
SELECT * FROM (
SELECT 'crashes' AS table_name, 'crash_record_id' AS column_name, count(*) FILTER (WHERE crash_record_id IS NULL OR upper(trim(crash_record_id)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'crash_date' AS column_name, count(*) FILTER (WHERE crash_date IS NULL OR upper(trim(crash_date)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'traffic_control_device' AS column_name, count(*) FILTER (WHERE traffic_control_device IS NULL OR upper(trim(traffic_control_device)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'weather_condition' AS column_name, count(*) FILTER (WHERE weather_condition IS NULL OR upper(trim(weather_condition)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'lighting_condition' AS column_name, count(*) FILTER (WHERE lighting_condition IS NULL OR upper(trim(lighting_condition)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'first_crash_type' AS column_name, count(*) FILTER (WHERE first_crash_type IS NULL OR upper(trim(first_crash_type)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'trafficway_type' AS column_name, count(*) FILTER (WHERE trafficway_type IS NULL OR upper(trim(trafficway_type)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'alignment' AS column_name, count(*) FILTER (WHERE alignment IS NULL OR upper(trim(alignment)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'roadway_surface_cond' AS column_name, count(*) FILTER (WHERE roadway_surface_cond IS NULL OR upper(trim(roadway_surface_cond)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'road_defect' AS column_name, count(*) FILTER (WHERE road_defect IS NULL OR upper(trim(road_defect)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'crash_type' AS column_name, count(*) FILTER (WHERE crash_type IS NULL OR upper(trim(crash_type)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'intersection_related_i' AS column_name, count(*) FILTER (WHERE intersection_related_i IS NULL OR upper(trim(intersection_related_i)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'damage' AS column_name, count(*) FILTER (WHERE damage IS NULL OR upper(trim(damage)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'prim_contributory_cause' AS column_name, count(*) FILTER (WHERE prim_contributory_cause IS NULL OR upper(trim(prim_contributory_cause)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'num_units' AS column_name, count(*) FILTER (WHERE num_units IS NULL OR isnan(num_units::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'most_severe_injury' AS column_name, count(*) FILTER (WHERE most_severe_injury IS NULL OR upper(trim(most_severe_injury)) = 'UNKNOWN')::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'injuries_total' AS column_name, count(*) FILTER (WHERE injuries_total IS NULL OR isnan(injuries_total::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'injuries_fatal' AS column_name, count(*) FILTER (WHERE injuries_fatal IS NULL OR isnan(injuries_fatal::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'injuries_incapacitating' AS column_name, count(*) FILTER (WHERE injuries_incapacitating IS NULL OR isnan(injuries_incapacitating::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'injuries_non_incapacitating' AS column_name, count(*) FILTER (WHERE injuries_non_incapacitating IS NULL OR isnan(injuries_non_incapacitating::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'injuries_reported_not_evident' AS column_name, count(*) FILTER (WHERE injuries_reported_not_evident IS NULL OR isnan(injuries_reported_not_evident::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'injuries_no_indication' AS column_name, count(*) FILTER (WHERE injuries_no_indication IS NULL OR isnan(injuries_no_indication::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'crash_hour' AS column_name, count(*) FILTER (WHERE crash_hour IS NULL OR isnan(crash_hour::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'crash_day_of_week' AS column_name, count(*) FILTER (WHERE crash_day_of_week IS NULL OR isnan(crash_day_of_week::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'crashes' AS table_name, 'crash_month' AS column_name, count(*) FILTER (WHERE crash_month IS NULL OR isnan(crash_month::DOUBLE))::BIGINT AS missing FROM crashes
UNION ALL SELECT 'flights' AS table_name, 'FlightDate' AS column_name, count(*) FILTER (WHERE FlightDate IS NULL OR upper(trim(FlightDate)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Airline' AS column_name, count(*) FILTER (WHERE Airline IS NULL OR upper(trim(Airline)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Origin' AS column_name, count(*) FILTER (WHERE Origin IS NULL OR upper(trim(Origin)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Dest' AS column_name, count(*) FILTER (WHERE Dest IS NULL OR upper(trim(Dest)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Cancelled' AS column_name, count(*) FILTER (WHERE Cancelled IS NULL OR upper(trim(Cancelled)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Diverted' AS column_name, count(*) FILTER (WHERE Diverted IS NULL OR upper(trim(Diverted)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'CRSDepTime' AS column_name, count(*) FILTER (WHERE CRSDepTime IS NULL OR isnan(CRSDepTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DepTime' AS column_name, count(*) FILTER (WHERE DepTime IS NULL OR isnan(DepTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DepDelayMinutes' AS column_name, count(*) FILTER (WHERE DepDelayMinutes IS NULL OR isnan(DepDelayMinutes::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DepDelay' AS column_name, count(*) FILTER (WHERE DepDelay IS NULL OR isnan(DepDelay::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ArrTime' AS column_name, count(*) FILTER (WHERE ArrTime IS NULL OR isnan(ArrTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ArrDelayMinutes' AS column_name, count(*) FILTER (WHERE ArrDelayMinutes IS NULL OR isnan(ArrDelayMinutes::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'AirTime' AS column_name, count(*) FILTER (WHERE AirTime IS NULL OR isnan(AirTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'CRSElapsedTime' AS column_name, count(*) FILTER (WHERE CRSElapsedTime IS NULL OR isnan(CRSElapsedTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ActualElapsedTime' AS column_name, count(*) FILTER (WHERE ActualElapsedTime IS NULL OR isnan(ActualElapsedTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Distance' AS column_name, count(*) FILTER (WHERE Distance IS NULL OR isnan(Distance::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Year' AS column_name, count(*) FILTER (WHERE Year IS NULL OR isnan(Year::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Quarter' AS column_name, count(*) FILTER (WHERE Quarter IS NULL OR isnan(Quarter::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Month' AS column_name, count(*) FILTER (WHERE Month IS NULL OR isnan(Month::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DayofMonth' AS column_name, count(*) FILTER (WHERE DayofMonth IS NULL OR isnan(DayofMonth::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DayOfWeek' AS column_name, count(*) FILTER (WHERE DayOfWeek IS NULL OR isnan(DayOfWeek::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Marketing_Airline_Network' AS column_name, count(*) FILTER (WHERE Marketing_Airline_Network IS NULL OR upper(trim(Marketing_Airline_Network)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Operated_or_Branded_Code_Share_Partners' AS column_name, count(*) FILTER (WHERE Operated_or_Branded_Code_Share_Partners IS NULL OR upper(trim(Operated_or_Branded_Code_Share_Partners)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DOT_ID_Marketing_Airline' AS column_name, count(*) FILTER (WHERE DOT_ID_Marketing_Airline IS NULL OR isnan(DOT_ID_Marketing_Airline::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'IATA_Code_Marketing_Airline' AS column_name, count(*) FILTER (WHERE IATA_Code_Marketing_Airline IS NULL OR upper(trim(IATA_Code_Marketing_Airline)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Flight_Number_Marketing_Airline' AS column_name, count(*) FILTER (WHERE Flight_Number_Marketing_Airline IS NULL OR isnan(Flight_Number_Marketing_Airline::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Operating_Airline' AS column_name, count(*) FILTER (WHERE Operating_Airline IS NULL OR upper(trim(Operating_Airline)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DOT_ID_Operating_Airline' AS column_name, count(*) FILTER (WHERE DOT_ID_Operating_Airline IS NULL OR isnan(DOT_ID_Operating_Airline::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'IATA_Code_Operating_Airline' AS column_name, count(*) FILTER (WHERE IATA_Code_Operating_Airline IS NULL OR upper(trim(IATA_Code_Operating_Airline)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Tail_Number' AS column_name, count(*) FILTER (WHERE Tail_Number IS NULL OR upper(trim(Tail_Number)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'Flight_Number_Operating_Airline' AS column_name, count(*) FILTER (WHERE Flight_Number_Operating_Airline IS NULL OR isnan(Flight_Number_Operating_Airline::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginAirportID' AS column_name, count(*) FILTER (WHERE OriginAirportID IS NULL OR isnan(OriginAirportID::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginAirportSeqID' AS column_name, count(*) FILTER (WHERE OriginAirportSeqID IS NULL OR isnan(OriginAirportSeqID::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginCityMarketID' AS column_name, count(*) FILTER (WHERE OriginCityMarketID IS NULL OR isnan(OriginCityMarketID::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginCityName' AS column_name, count(*) FILTER (WHERE OriginCityName IS NULL OR upper(trim(OriginCityName)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginState' AS column_name, count(*) FILTER (WHERE OriginState IS NULL OR upper(trim(OriginState)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginStateFips' AS column_name, count(*) FILTER (WHERE OriginStateFips IS NULL OR isnan(OriginStateFips::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginStateName' AS column_name, count(*) FILTER (WHERE OriginStateName IS NULL OR upper(trim(OriginStateName)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'OriginWac' AS column_name, count(*) FILTER (WHERE OriginWac IS NULL OR isnan(OriginWac::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestAirportID' AS column_name, count(*) FILTER (WHERE DestAirportID IS NULL OR isnan(DestAirportID::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestAirportSeqID' AS column_name, count(*) FILTER (WHERE DestAirportSeqID IS NULL OR isnan(DestAirportSeqID::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestCityMarketID' AS column_name, count(*) FILTER (WHERE DestCityMarketID IS NULL OR isnan(DestCityMarketID::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestCityName' AS column_name, count(*) FILTER (WHERE DestCityName IS NULL OR upper(trim(DestCityName)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestState' AS column_name, count(*) FILTER (WHERE DestState IS NULL OR upper(trim(DestState)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestStateFips' AS column_name, count(*) FILTER (WHERE DestStateFips IS NULL OR isnan(DestStateFips::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestStateName' AS column_name, count(*) FILTER (WHERE DestStateName IS NULL OR upper(trim(DestStateName)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DestWac' AS column_name, count(*) FILTER (WHERE DestWac IS NULL OR isnan(DestWac::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DepDel15' AS column_name, count(*) FILTER (WHERE DepDel15 IS NULL OR isnan(DepDel15::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DepartureDelayGroups' AS column_name, count(*) FILTER (WHERE DepartureDelayGroups IS NULL OR isnan(DepartureDelayGroups::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DepTimeBlk' AS column_name, count(*) FILTER (WHERE DepTimeBlk IS NULL OR upper(trim(DepTimeBlk)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'TaxiOut' AS column_name, count(*) FILTER (WHERE TaxiOut IS NULL OR isnan(TaxiOut::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'WheelsOff' AS column_name, count(*) FILTER (WHERE WheelsOff IS NULL OR isnan(WheelsOff::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'WheelsOn' AS column_name, count(*) FILTER (WHERE WheelsOn IS NULL OR isnan(WheelsOn::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'TaxiIn' AS column_name, count(*) FILTER (WHERE TaxiIn IS NULL OR isnan(TaxiIn::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'CRSArrTime' AS column_name, count(*) FILTER (WHERE CRSArrTime IS NULL OR isnan(CRSArrTime::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ArrDelay' AS column_name, count(*) FILTER (WHERE ArrDelay IS NULL OR isnan(ArrDelay::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ArrDel15' AS column_name, count(*) FILTER (WHERE ArrDel15 IS NULL OR isnan(ArrDel15::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ArrivalDelayGroups' AS column_name, count(*) FILTER (WHERE ArrivalDelayGroups IS NULL OR isnan(ArrivalDelayGroups::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'ArrTimeBlk' AS column_name, count(*) FILTER (WHERE ArrTimeBlk IS NULL OR upper(trim(ArrTimeBlk)) = 'UNKNOWN')::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DistanceGroup' AS column_name, count(*) FILTER (WHERE DistanceGroup IS NULL OR isnan(DistanceGroup::DOUBLE))::BIGINT AS missing FROM flights
UNION ALL SELECT 'flights' AS table_name, 'DivAirportLandings' AS column_name, count(*) FILTER (WHERE DivAirportLandings IS NULL OR isnan(DivAirportLandings::DOUBLE))::BIGINT AS missing FROM flights
) WHERE missing > 0
