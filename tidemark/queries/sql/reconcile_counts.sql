SELECT (SELECT count(*) FROM game_logs) AS source_count,
       (SELECT count(*) FROM pit_daily) AS pit_count,
       (SELECT count(*) FROM snopit_daily) AS snopit_count
