-- Crash count and injury share per primary-cause family.
WITH f AS (
  SELECT CASE
    WHEN regexp_matches(upper(coalesce(prim_contributory_cause,'')), 'PHONE|TEXTING|DISTRACTION|ELECTRONIC') THEN 'Distracted'
    WHEN regexp_matches(upper(coalesce(prim_contributory_cause,'')), 'DISREGARDING|STOP SIGN|YIELD|RED LIGHT') THEN 'Sign_Signal_Violation'
    WHEN regexp_matches(upper(coalesce(prim_contributory_cause,'')), 'SPEED|FOLLOWING|ERRATIC|RECKLESS') THEN 'Speed_Aggressive'
    WHEN regexp_matches(upper(coalesce(prim_contributory_cause,'')), 'ALCOHOL|DRINKING|DRUGS|PHYSICAL') THEN 'Impairment'
    WHEN regexp_matches(upper(coalesce(prim_contributory_cause,'')), 'IMPROPER|WRONG SIDE|TURNING') THEN 'Improper_Maneuver'
    WHEN regexp_matches(upper(coalesce(prim_contributory_cause,'')), 'ANIMAL|WEATHER|VISION|ROAD|OBSTRUCTED') THEN 'External_Factor'
    ELSE 'Other' END AS family,
    CASE WHEN crash_type IS NULL THEN NULL ELSE (crash_type = 'INJURY AND / OR TOW DUE TO CRASH')::INTEGER END AS inj
  FROM crashes)
SELECT family, count(*)::BIGINT AS crashes, avg(inj)::DOUBLE AS injury_share FROM f GROUP BY family
