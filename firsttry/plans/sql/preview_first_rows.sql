SELECT row_number() OVER (ORDER BY row_id)::INT AS place, *
FROM train_log
QUALIFY place <= 100
