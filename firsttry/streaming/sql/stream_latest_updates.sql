SELECT * EXCLUDE (delivery_id, received_at), delivery_id, received_at,
    count(DISTINCT delivery_id) OVER (PARTITION BY row_id) AS n_versions
FROM log_updates
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivery_id DESC) = 1
