"""DuckDB reference queries for the error log reports."""

ERROR_RUN_JOIN_CONDITION = """
    starts_with(description, 'Load of ' || load_owner || '.' || load_object || ' ')
    AND created_on BETWEEN load_inst - INTERVAL 1 SECOND AND load_inst + INTERVAL 5 SECOND"""

RECENT_ERRORS = (
    "SELECT * FROM error_log WHERE created_on >= TIMESTAMP '2024-01-31 14:00'"
)

RECENT_ROWS = "SELECT * FROM run_log WHERE load_inst >= TIMESTAMP '2024-01-30 15:00'"

ERROR_SIGNATURES = r"""
    WITH signed AS (
        SELECT *, translate(coalesce(message, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                      .regexp_replace('(?s)>>.*?<<', '?', 'g')
                      .regexp_replace('[0-9]+', '#', 'g')
                      .regexp_replace('[ \t\r\n]+', ' ', 'g') AS blanked
        FROM error_log
    )
    SELECT code, trim(blanked, ' ') AS signature, count(*) AS num_errors,
           count(DISTINCT created_by) AS num_users, min(created_on) AS first_seen, max(created_on) AS last_seen
    FROM signed GROUP BY ALL"""

ERROR_ORIGINS = """
    WITH errors AS (
        SELECT row_number() OVER () AS error_no, created_on, string_split(error_trace, chr(10)) AS lines
        FROM error_log
    ),
    frames AS (
        SELECT *, place = min(place) OVER (PARTITION BY error_no) AS is_origin
        FROM (SELECT error_no, created_on, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
              FROM errors)
        WHERE regexp_full_match(line, 'at [^ ]+ line [0-9]{1,9}')
    )
    SELECT split_part(line, ' ', 2) AS unit_name, split_part(line, ' ', 4)::INTEGER AS line_no,
           count(*) FILTER (is_origin) AS num_origins, count(DISTINCT error_no) AS num_errors,
           count(*) AS num_frames, max(created_on) AS last_seen
    FROM frames GROUP BY ALL"""

ERROR_INCIDENTS = """
    WITH paused AS (
        SELECT *, created_on - lag(created_on) OVER w > INTERVAL 300 SECOND AS after_pause
        FROM error_log WINDOW w AS (PARTITION BY created_by, session_id ORDER BY created_on)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_pause) OVER w AS incident
        FROM paused WINDOW w AS (PARTITION BY created_by, session_id ORDER BY created_on)
    )
    SELECT created_by, session_id, min(created_on) AS started_on, max(created_on) AS ended_on,
           count(*) AS num_errors, count(DISTINCT code) AS num_codes,
           first(code ORDER BY created_on, code) AS first_code
    FROM numbered GROUP BY created_by, session_id, incident"""

FAILED_RUN_ERRORS = f"""
    WITH matches AS (
        SELECT load_inst, load_owner, load_object, created_on, code
        FROM run_log JOIN error_log ON {ERROR_RUN_JOIN_CONDITION}
    )
    SELECT load_inst, load_owner, load_object, count(code) AS num_errors, min(created_on) AS first_error_on,
           first(code ORDER BY created_on, code) AS first_code
    FROM run_log LEFT JOIN matches USING (load_inst, load_owner, load_object)
    WHERE is_success = 'N' GROUP BY ALL"""
