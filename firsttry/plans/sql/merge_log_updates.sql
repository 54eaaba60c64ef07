WITH newest AS (
    SELECT * EXCLUDE (received_at) FROM log_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC) = 1
), merged AS (
    SELECT DISTINCT *, 'kept' AS origin FROM train_log ANTI JOIN newest USING (row_id)
    UNION ALL BY NAME
    SELECT *, if(row_id IN (SELECT row_id FROM train_log), 'replaced', 'added') AS origin
    FROM newest
)
SELECT * FROM merged
