-- The real channel beside the feed's label.
SELECT 'Online' AS channel, row_id, ta_insert_dt, s.channel AS feed_label FROM stg_online s
UNION ALL
SELECT 'Offline', row_id, ta_insert_dt, channel FROM stg_offline
