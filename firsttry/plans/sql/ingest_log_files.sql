WITH lines AS (
    SELECT file_name, line_no,
        string_split(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', ''), chr(9))
            AS fields
    FROM log_lines
), headers AS (
    SELECT file_name,
        [translate(x, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR x IN fields]
            AS header
    FROM lines WHERE line_no = 1
), texts AS (
    SELECT file_name, line_no, header, fields,
        nullif(fields[list_position(header, 'row')], '') AS row_id,
        nullif(fields[list_position(header, 'anon student id')], '') AS student_id,
        nullif(fields[list_position(header, 'problem hierarchy')], '') AS problem_hierarchy,
        nullif(fields[list_position(header, 'problem name')], '') AS problem_name,
        nullif(fields[list_position(header, 'problem view')], '') AS problem_view,
        nullif(fields[list_position(header, 'step name')], '') AS step_name,
        nullif(fields[list_position(header, 'step start time')], '') AS step_start_time,
        nullif(fields[list_position(header, 'first transaction time')], '')
            AS first_transaction_time,
        nullif(fields[list_position(header, 'correct transaction time')], '')
            AS correct_transaction_time,
        nullif(fields[list_position(header, 'step end time')], '') AS step_end_time,
        nullif(fields[list_position(header, 'step duration (sec)')], '') AS step_duration_sec,
        nullif(fields[list_position(header, 'correct step duration (sec)')], '')
            AS correct_step_duration_sec,
        nullif(fields[list_position(header, 'error step duration (sec)')], '')
            AS error_step_duration_sec,
        nullif(fields[list_position(header, 'correct first attempt')], '') AS correct_first_attempt,
        nullif(fields[list_position(header, 'incorrects')], '') AS incorrects,
        nullif(fields[list_position(header, 'hints')], '') AS hints,
        nullif(fields[list_position(header, 'corrects')], '') AS corrects,
        nullif(fields[list_position(header, 'kc(default)')], '') AS kc_default,
        nullif(fields[list_position(header, 'opportunity(default)')], '') AS opportunity_default
    FROM lines LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1
), judged AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(list_contains(header, 'row'), false) THEN 'no_header'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN try_cast(row_id AS BIGINT) IS NULL OR NOT regexp_full_match(row_id, '-?[0-9]+')
                OR try_cast(correct_first_attempt AS INT) NOT IN (0, 1)
                OR list_bool_or([x IS NOT NULL AND NOT (
                    regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INT) IS NOT NULL
                ) FOR x IN [
                    problem_view, correct_first_attempt, incorrects, hints, corrects
                ]])
                OR list_bool_or([NOT (
                    regexp_full_match(x, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(x AS DOUBLE))
                ) FOR x IN [
                    step_duration_sec, correct_step_duration_sec, error_step_duration_sec
                ]])
                OR list_bool_or([x IS NOT NULL AND NOT coalesce(
                    regexp_full_match(x, '.{19}(\.[0-9]{1,6})?') AND x >= '0001'
                    AND strftime(try_cast(x AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = x[:19], false
                ) FOR x IN [
                    step_start_time, first_transaction_time, correct_transaction_time,
                    step_end_time
                ]])
                THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM texts
), accepted AS (
    SELECT file_name, line_no,
        try_cast(row_id AS BIGINT) AS row_id,
        student_id,
        problem_hierarchy,
        problem_name,
        try_cast(problem_view AS INT) AS problem_view,
        step_name,
        try_cast(step_start_time AS TIMESTAMP) AS step_start_time,
        try_cast(first_transaction_time AS TIMESTAMP) AS first_transaction_time,
        try_cast(correct_transaction_time AS TIMESTAMP) AS correct_transaction_time,
        try_cast(step_end_time AS TIMESTAMP) AS step_end_time,
        try_cast(step_duration_sec AS DOUBLE) AS step_duration_sec,
        try_cast(correct_step_duration_sec AS DOUBLE) AS correct_step_duration_sec,
        try_cast(error_step_duration_sec AS DOUBLE) AS error_step_duration_sec,
        try_cast(correct_first_attempt AS INT) AS correct_first_attempt,
        try_cast(incorrects AS INT) AS incorrects,
        try_cast(hints AS INT) AS hints,
        try_cast(corrects AS INT) AS corrects,
        kc_default,
        opportunity_default
    FROM judged WHERE status = 'ok'
)
FROM (SELECT file_name, line_no, status FROM judged)
LEFT JOIN accepted USING (file_name, line_no)
