-- Both feeds stacked by column name; the table decides the channel.
SELECT * REPLACE ('Online' AS channel) FROM stg_online
UNION ALL BY NAME
SELECT * REPLACE ('Offline' AS channel) FROM stg_offline
