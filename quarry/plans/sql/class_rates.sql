-- Share of injury crashes per category of every text variable of crashes.
WITH long AS (
  SELECT v.variable, v.category, (crash_type = 'INJURY AND / OR TOW DUE TO CRASH')::BIGINT AS pos
  FROM crashes,
  LATERAL (VALUES
    ('traffic_control_device', traffic_control_device), ('weather_condition', weather_condition),
    ('lighting_condition', lighting_condition), ('first_crash_type', first_crash_type),
    ('trafficway_type', trafficway_type), ('alignment', alignment),
    ('roadway_surface_cond', roadway_surface_cond), ('road_defect', road_defect),
    ('intersection_related_i', intersection_related_i), ('damage', damage),
    ('prim_contributory_cause', prim_contributory_cause), ('most_severe_injury', most_severe_injury)
  ) AS v(variable, category)
  WHERE crash_type IS NOT NULL
), agg AS (
  SELECT variable, category, count(*) AS rows, sum(pos)::DOUBLE / count(*) AS positive_share
  FROM long GROUP BY variable, category
)
SELECT variable, category, rows, positive_share, 1 - positive_share AS negative_share,
       row_number() OVER (PARTITION BY variable ORDER BY positive_share DESC, category ASC NULLS LAST)::INTEGER AS rank
FROM agg
