-- The rows that both feeds append, stacked.
-- uses: stage_online_feed, stage_offline_feed
SELECT * REPLACE ('Online' AS channel) FROM stage_online_feed
UNION ALL BY NAME
SELECT * REPLACE ('Offline' AS channel) FROM stage_offline_feed
