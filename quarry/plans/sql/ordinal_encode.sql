-- Fixed ranks of ordered crash variables.
SELECT crash_record_id,
  (CASE upper(trim(intersection_related_i)) WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END)::INTEGER AS intersection,
  (CASE upper(trim(lighting_condition)) WHEN 'DAYLIGHT' THEN 1 WHEN 'DAWN' THEN 2 WHEN 'DUSK' THEN 3 WHEN 'DARKNESS, LIGHTED ROAD' THEN 4 WHEN 'DARKNESS' THEN 5 END)::INTEGER AS lighting,
  (CASE upper(trim(damage)) WHEN '$500 OR LESS' THEN 1 WHEN '$501 - $1,500' THEN 2 WHEN 'OVER $1,500' THEN 3 END)::INTEGER AS damage,
  (CASE upper(trim(roadway_surface_cond)) WHEN 'OTHER' THEN 0 WHEN 'DRY' THEN 1 WHEN 'SAND, MUD, DIRT' THEN 2 WHEN 'WET' THEN 3 WHEN 'SNOW OR SLUSH' THEN 4 WHEN 'ICE' THEN 5 END)::INTEGER AS surface,
  (CASE upper(trim(road_defect)) WHEN 'OTHER' THEN 0 WHEN 'NO DEFECTS' THEN 1 WHEN 'WORN SURFACE' THEN 2 WHEN 'SHOULDER DEFECT' THEN 3 WHEN 'RUT, HOLES' THEN 4 WHEN 'DEBRIS ON ROADWAY' THEN 5 END)::INTEGER AS defect,
  (CASE upper(trim(crash_type)) WHEN 'NO INJURY / DRIVE AWAY' THEN 0 WHEN 'INJURY AND / OR TOW DUE TO CRASH' THEN 1 END)::INTEGER AS target
FROM crashes
