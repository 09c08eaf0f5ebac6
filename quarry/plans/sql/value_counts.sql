-- Frequency of every non-null value of every text crash column.
SELECT column_name, value, count(*)::BIGINT AS cnt FROM (
SELECT 'traffic_control_device' AS column_name, traffic_control_device AS value FROM crashes
UNION ALL SELECT 'weather_condition' AS column_name, weather_condition AS value FROM crashes
UNION ALL SELECT 'lighting_condition' AS column_name, lighting_condition AS value FROM crashes
UNION ALL SELECT 'first_crash_type' AS column_name, first_crash_type AS value FROM crashes
UNION ALL SELECT 'trafficway_type' AS column_name, trafficway_type AS value FROM crashes
UNION ALL SELECT 'alignment' AS column_name, alignment AS value FROM crashes
UNION ALL SELECT 'roadway_surface_cond' AS column_name, roadway_surface_cond AS value FROM crashes
UNION ALL SELECT 'road_defect' AS column_name, road_defect AS value FROM crashes
UNION ALL SELECT 'crash_type' AS column_name, crash_type AS value FROM crashes
UNION ALL SELECT 'intersection_related_i' AS column_name, intersection_related_i AS value FROM crashes
UNION ALL SELECT 'damage' AS column_name, damage AS value FROM crashes
UNION ALL SELECT 'prim_contributory_cause' AS column_name, prim_contributory_cause AS value FROM crashes
UNION ALL SELECT 'most_severe_injury' AS column_name, most_severe_injury AS value FROM crashes
) WHERE value IS NOT NULL GROUP BY column_name, value
