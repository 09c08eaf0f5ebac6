-- Time blocks ranked by start time, with period-19 cyclic terms.
WITH v AS (SELECT DISTINCT b FROM (SELECT DepTimeBlk AS b FROM flights UNION ALL SELECT ArrTimeBlk FROM flights) WHERE b IS NOT NULL),
r AS (SELECT b, (row_number() OVER (ORDER BY (NOT regexp_full_match(b, '[0-9]{4}-[0-9]{4}')),
        CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{4}') THEN substr(b, 1, 4)::INTEGER END, b COLLATE "C") - 1)::INTEGER AS rk FROM v)
SELECT f.DepTimeBlk, f.ArrTimeBlk, d.rk AS dep_block, a.rk AS arr_block,
  sin(2*pi()*d.rk/19) AS dep_block_sin, cos(2*pi()*d.rk/19) AS dep_block_cos, sin(2*pi()*a.rk/19) AS arr_block_sin, cos(2*pi()*a.rk/19) AS arr_block_cos
FROM flights f LEFT JOIN r d ON f.DepTimeBlk = d.b LEFT JOIN r a ON f.ArrTimeBlk = a.b
