-- Every staged row as the list of its text columns.
SELECT list_value(*COLUMNS(* EXCLUDE ta_insert_dt)) AS fields, ta_insert_dt, 'Online' AS channel
FROM stg_online
UNION ALL
SELECT list_value(*COLUMNS(* EXCLUDE ta_insert_dt)), ta_insert_dt, 'Offline' FROM stg_offline
