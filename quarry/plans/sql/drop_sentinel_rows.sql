-- Crash rows without any text cell equal to UNKNOWN.
SELECT * FROM crashes
WHERE NOT (coalesce(crash_record_id = 'UNKNOWN', FALSE)
   OR coalesce(crash_date = 'UNKNOWN', FALSE)
   OR coalesce(traffic_control_device = 'UNKNOWN', FALSE)
   OR coalesce(weather_condition = 'UNKNOWN', FALSE)
   OR coalesce(lighting_condition = 'UNKNOWN', FALSE)
   OR coalesce(first_crash_type = 'UNKNOWN', FALSE)
   OR coalesce(trafficway_type = 'UNKNOWN', FALSE)
   OR coalesce(alignment = 'UNKNOWN', FALSE)
   OR coalesce(roadway_surface_cond = 'UNKNOWN', FALSE)
   OR coalesce(road_defect = 'UNKNOWN', FALSE)
   OR coalesce(crash_type = 'UNKNOWN', FALSE)
   OR coalesce(intersection_related_i = 'UNKNOWN', FALSE)
   OR coalesce(damage = 'UNKNOWN', FALSE)
   OR coalesce(prim_contributory_cause = 'UNKNOWN', FALSE)
   OR coalesce(most_severe_injury = 'UNKNOWN', FALSE))
