-- Sine and cosine of the minute of day of HHMM clock numbers.
SELECT CASE WHEN (trunc(CRSDepTime)::BIGINT >= 0 AND trunc(CRSDepTime)::BIGINT // 100 <= 23 AND trunc(CRSDepTime)::BIGINT % 100 <= 59) THEN round(sin(2*pi()*(60 * (trunc(CRSDepTime)::BIGINT // 100) + trunc(CRSDepTime)::BIGINT % 100)/1440), 6) ELSE 0.0 END AS CRSDepTime_sin,
  CASE WHEN (trunc(CRSDepTime)::BIGINT >= 0 AND trunc(CRSDepTime)::BIGINT // 100 <= 23 AND trunc(CRSDepTime)::BIGINT % 100 <= 59) THEN round(cos(2*pi()*(60 * (trunc(CRSDepTime)::BIGINT // 100) + trunc(CRSDepTime)::BIGINT % 100)/1440), 6) ELSE 1.0 END AS CRSDepTime_cos,
  CASE WHEN (trunc(DepTime)::BIGINT >= 0 AND trunc(DepTime)::BIGINT // 100 <= 23 AND trunc(DepTime)::BIGINT % 100 <= 59) THEN round(sin(2*pi()*(60 * (trunc(DepTime)::BIGINT // 100) + trunc(DepTime)::BIGINT % 100)/1440), 6) ELSE 0.0 END AS DepTime_sin,
  CASE WHEN (trunc(DepTime)::BIGINT >= 0 AND trunc(DepTime)::BIGINT // 100 <= 23 AND trunc(DepTime)::BIGINT % 100 <= 59) THEN round(cos(2*pi()*(60 * (trunc(DepTime)::BIGINT // 100) + trunc(DepTime)::BIGINT % 100)/1440), 6) ELSE 1.0 END AS DepTime_cos,
  CASE WHEN (trunc(CRSArrTime)::BIGINT >= 0 AND trunc(CRSArrTime)::BIGINT // 100 <= 23 AND trunc(CRSArrTime)::BIGINT % 100 <= 59) THEN round(sin(2*pi()*(60 * (trunc(CRSArrTime)::BIGINT // 100) + trunc(CRSArrTime)::BIGINT % 100)/1440), 6) ELSE 0.0 END AS CRSArrTime_sin,
  CASE WHEN (trunc(CRSArrTime)::BIGINT >= 0 AND trunc(CRSArrTime)::BIGINT // 100 <= 23 AND trunc(CRSArrTime)::BIGINT % 100 <= 59) THEN round(cos(2*pi()*(60 * (trunc(CRSArrTime)::BIGINT // 100) + trunc(CRSArrTime)::BIGINT % 100)/1440), 6) ELSE 1.0 END AS CRSArrTime_cos,
  CASE WHEN (trunc(ArrTime)::BIGINT >= 0 AND trunc(ArrTime)::BIGINT // 100 <= 23 AND trunc(ArrTime)::BIGINT % 100 <= 59) THEN round(sin(2*pi()*(60 * (trunc(ArrTime)::BIGINT // 100) + trunc(ArrTime)::BIGINT % 100)/1440), 6) ELSE 0.0 END AS ArrTime_sin,
  CASE WHEN (trunc(ArrTime)::BIGINT >= 0 AND trunc(ArrTime)::BIGINT // 100 <= 23 AND trunc(ArrTime)::BIGINT % 100 <= 59) THEN round(cos(2*pi()*(60 * (trunc(ArrTime)::BIGINT // 100) + trunc(ArrTime)::BIGINT % 100)/1440), 6) ELSE 1.0 END AS ArrTime_cos,
  CASE WHEN (trunc(WheelsOff)::BIGINT >= 0 AND trunc(WheelsOff)::BIGINT // 100 <= 23 AND trunc(WheelsOff)::BIGINT % 100 <= 59) THEN round(sin(2*pi()*(60 * (trunc(WheelsOff)::BIGINT // 100) + trunc(WheelsOff)::BIGINT % 100)/1440), 6) ELSE 0.0 END AS WheelsOff_sin,
  CASE WHEN (trunc(WheelsOff)::BIGINT >= 0 AND trunc(WheelsOff)::BIGINT // 100 <= 23 AND trunc(WheelsOff)::BIGINT % 100 <= 59) THEN round(cos(2*pi()*(60 * (trunc(WheelsOff)::BIGINT // 100) + trunc(WheelsOff)::BIGINT % 100)/1440), 6) ELSE 1.0 END AS WheelsOff_cos,
  CASE WHEN (trunc(WheelsOn)::BIGINT >= 0 AND trunc(WheelsOn)::BIGINT // 100 <= 23 AND trunc(WheelsOn)::BIGINT % 100 <= 59) THEN round(sin(2*pi()*(60 * (trunc(WheelsOn)::BIGINT // 100) + trunc(WheelsOn)::BIGINT % 100)/1440), 6) ELSE 0.0 END AS WheelsOn_sin,
  CASE WHEN (trunc(WheelsOn)::BIGINT >= 0 AND trunc(WheelsOn)::BIGINT // 100 <= 23 AND trunc(WheelsOn)::BIGINT % 100 <= 59) THEN round(cos(2*pi()*(60 * (trunc(WheelsOn)::BIGINT // 100) + trunc(WheelsOn)::BIGINT % 100)/1440), 6) ELSE 1.0 END AS WheelsOn_cos
FROM flights
