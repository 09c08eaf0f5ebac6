-- Alignment text split into curvature and grade codes.
SELECT crash_record_id, alignment,
  (CASE WHEN upper(coalesce(alignment,'')) LIKE '%CURVE%' THEN 0 WHEN upper(coalesce(alignment,'')) LIKE '%STRAIGHT%' THEN 1 END)::INTEGER AS alignment_curvature,
  (CASE WHEN upper(coalesce(alignment,'')) LIKE '%LEVEL%' THEN 0 WHEN upper(coalesce(alignment,'')) LIKE '%GRADE%' THEN 1
        WHEN upper(coalesce(alignment,'')) LIKE '%HILLCREST%' THEN 2 END)::INTEGER AS alignment_grade
FROM crashes
