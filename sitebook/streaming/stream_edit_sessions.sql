WITH edits AS (
    SELECT *, coalesce(changed_at > lag(changed_at) OVER turn + INTERVAL 30 MINUTE, true) AS opens
    FROM (SELECT DISTINCT change_id, changed_at, made_by, change_kind FROM record_change)
    WHERE made_by IS NOT NULL
    WINDOW turn AS (PARTITION BY made_by ORDER BY changed_at, change_id)
)
SELECT made_by, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS edit_count, count(*) FILTER (change_kind = 'delete') AS delete_count
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY made_by ORDER BY changed_at, change_id) AS session
    FROM edits
)
GROUP BY made_by, session
