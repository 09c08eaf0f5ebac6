-- Sine and cosine of calendar numbers by fixed periods.
SELECT sin(2*pi()*((Quarter-1) % 4)/4) AS Quarter_sin, cos(2*pi()*((Quarter-1) % 4)/4) AS Quarter_cos,
       sin(2*pi()*((Month-1) % 12)/12) AS Month_sin, cos(2*pi()*((Month-1) % 12)/12) AS Month_cos,
       sin(2*pi()*((DayOfWeek-1) % 7)/7) AS DayOfWeek_sin, cos(2*pi()*((DayOfWeek-1) % 7)/7) AS DayOfWeek_cos,
       sin(2*pi()*((DayofMonth-1) % 31)/31) AS DayofMonth_sin, cos(2*pi()*((DayofMonth-1) % 31)/31) AS DayofMonth_cos
FROM flights
