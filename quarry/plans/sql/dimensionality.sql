-- Record and variable counts of the three raw tables.
SELECT 'flights' AS table_name, count(*)::BIGINT AS records, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'flights')::BIGINT AS variables FROM flights
UNION ALL SELECT 'crashes', count(*)::BIGINT, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'crashes')::BIGINT FROM crashes
UNION ALL SELECT 'traffic_counts', count(*)::BIGINT, (SELECT count(*) FROM information_schema.columns WHERE table_name = 'traffic_counts')::BIGINT FROM traffic_counts
