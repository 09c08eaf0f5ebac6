"""Declared schemas of the raw tables the plans read.

Reading raw data with a declared schema avoids a schema-inference pass over
the whole input and makes a changed source fail loudly instead of silently
changing types.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(spec: str) -> StructType:
    kinds = {"s": StringType(), "d": DoubleType(), "i": IntegerType(), "l": LongType()}
    fields = []
    for item in spec.split():
        name, kind = item.rsplit(":", 1)
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


# Flight records: the column set of the public on-time performance files.
FLIGHTS = _schema(
    "FlightDate:s Airline:s Origin:s Dest:s Cancelled:s Diverted:s CRSDepTime:d DepTime:d "
    "DepDelayMinutes:d DepDelay:d ArrTime:d ArrDelayMinutes:d AirTime:d CRSElapsedTime:d "
    "ActualElapsedTime:d Distance:d Year:i Quarter:i Month:i DayofMonth:i DayOfWeek:i "
    "Marketing_Airline_Network:s Operated_or_Branded_Code_Share_Partners:s "
    "DOT_ID_Marketing_Airline:l IATA_Code_Marketing_Airline:s Flight_Number_Marketing_Airline:l "
    "Operating_Airline:s DOT_ID_Operating_Airline:l IATA_Code_Operating_Airline:s Tail_Number:s "
    "Flight_Number_Operating_Airline:l OriginAirportID:l OriginAirportSeqID:l OriginCityMarketID:l "
    "OriginCityName:s OriginState:s OriginStateFips:l OriginStateName:s OriginWac:l "
    "DestAirportID:l DestAirportSeqID:l DestCityMarketID:l DestCityName:s DestState:s "
    "DestStateFips:l DestStateName:s DestWac:l DepDel15:d DepartureDelayGroups:d DepTimeBlk:s "
    "TaxiOut:d WheelsOff:d WheelsOn:d TaxiIn:d CRSArrTime:d ArrDelay:d ArrDel15:d "
    "ArrivalDelayGroups:d ArrTimeBlk:s DistanceGroup:d DivAirportLandings:d"
)

# Police crash reports.
CRASHES = _schema(
    "crash_record_id:s crash_date:s traffic_control_device:s weather_condition:s "
    "lighting_condition:s first_crash_type:s trafficway_type:s alignment:s "
    "roadway_surface_cond:s road_defect:s crash_type:s intersection_related_i:s damage:s "
    "prim_contributory_cause:s num_units:i most_severe_injury:s injuries_total:d "
    "injuries_fatal:d injuries_incapacitating:d injuries_non_incapacitating:d "
    "injuries_reported_not_evident:d injuries_no_indication:d crash_hour:i "
    "crash_day_of_week:i crash_month:i"
)

# 15-minute vehicle counts per counting site.
TRAFFIC_COUNTS = _schema(
    "site_id:l Time:s Date:s Day_of_the_week:s CarCount:l BikeCount:l BusCount:l "
    "TruckCount:l Total:l Traffic_Situation:s"
)

# Airport dictionary.
AIRPORTS = _schema(
    "AirportID:l Code:s CityName:s State:s StateName:s StateFips:l CityMarketID:l Wac:l "
    "Latitude:d Longitude:d"
)

SCHEMAS = {
    "flights": FLIGHTS,
    "crashes": CRASHES,
    "traffic_counts": TRAFFIC_COUNTS,
    "airports": AIRPORTS,
}
