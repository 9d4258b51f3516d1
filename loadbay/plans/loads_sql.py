"""DuckDB reference queries for the load jobs."""

MOVE_SELECT_LIST = "move_id, revision, moved_at, lot_id, step_id, move_state, qty::BIGINT AS qty, unit_cost, reading, note"
SOURCE_MOVES = f"SELECT {MOVE_SELECT_LIST} FROM source_rows"
TARGET_MOVES = f"SELECT {MOVE_SELECT_LIST} FROM target_rows"

_LOG_CUTOFF = "TIMESTAMP '2023-10-23'"
_LOG_TIMES = """
    SELECT 1 AS log_no, 'ERROR_LOG/CLEANUP' AS load_object, list(created_on) AS times FROM error_log
    UNION ALL SELECT 2, 'CONF_LOG/CLEANUP', list(modified_on) FROM conf_log
    UNION ALL SELECT 3, 'RUN_LOG/CLEANUP', list(load_inst) FROM run_log"""
_EXPIRED_COUNT = f"coalesce(len([t FOR t IN times IF t < {_LOG_CUTOFF}]), 0)"


def _table_match_sql(side: str) -> str:
    return f"upper(r.{side}_own) = upper(c.{side}_own) AND upper(r.{side}_obj) = upper(c.{side}_obj)"


def _stale_flagged_rows_sql(side: str) -> str:
    """Build SQL for each entry's source or target rows, flagged ``stale`` if its load would delete them."""
    return f"""
        SELECT place, {MOVE_SELECT_LIST},
               CASE rule_column
                   WHEN 'move_id' THEN move_id WHEN 'revision' THEN revision WHEN 'lot_id' THEN lot_id
                   WHEN 'step_id' THEN step_id WHEN 'qty' THEN qty WHEN 'unit_cost' THEN unit_cost
               END AS own_number,
               CASE rule_column
                   WHEN 'move_state' THEN move_state WHEN 'reading' THEN reading WHEN 'note' THEN note
               END AS own_text,
               coalesce(own_number < rule_number, own_text < rule_text, moved_at < rule_time) AS below,
               coalesce(own_number > rule_number, own_text > rule_text, moved_at > rule_time) AS above,
               load_method = 'REF' OR CASE archive_col_oper
                   WHEN '<' THEN below WHEN '>' THEN above WHEN '<=' THEN NOT above
                   WHEN '>=' THEN NOT below WHEN '<>' THEN below OR above
               END AS stale
        FROM entries c JOIN {side}_rows r ON {_table_match_sql(side)}"""


def _totals_sql(side: str) -> str:
    return f"""
        SELECT place, count(move_id) AS n, coalesce(sum(qty), 0) AS qty,
               count(move_id) FILTER (stale) AS stale_n, coalesce(sum(qty) FILTER (stale), 0) AS stale_qty
        FROM entries LEFT JOIN ({_stale_flagged_rows_sql(side)}) USING (place) GROUP BY place"""


BATCH_ENTRIES = rf"""
    entries AS (
        SELECT *, row_number() OVER (ORDER BY load_category, load_order, target_own, target_obj) AS place,
               lower(archive_col_name) AS rule_column,
               if(rule_column IN ('move_id', 'revision', 'lot_id', 'step_id', 'qty', 'unit_cost'),
                  try_cast(archive_col_value AS DECIMAL(30, 8)), NULL) AS rule_number,
               if(rule_column IN ('move_state', 'reading', 'note') AND archive_col_value LIKE '''%''',
                  archive_col_value[2:-2], NULL) AS rule_text,
               to_days(try_cast(split_part(archive_col_value, '-', 2) AS INTEGER)) AS ago,
               if(rule_column = 'moved_at', CASE
                   WHEN archive_col_value LIKE 'DATE %' THEN try_cast(archive_col_value[7:-2] AS TIMESTAMP)
                   WHEN archive_col_value LIKE 'SYSDATE-%' THEN TIMESTAMP '2024-01-31 15:00' - ago
                   WHEN archive_col_value LIKE 'TRUNC(SYSDATE)-%' THEN TIMESTAMP '2024-01-31' - ago
               END, NULL) AS rule_time,
               rule_column IS NULL OR rule_number IS NOT NULL OR rule_text IS NOT NULL
                   OR rule_time IS NOT NULL AS usable
        FROM batch_conf
    ),
    sources AS ({_totals_sql("source")}),
    targets AS ({_totals_sql("target")})"""


def _batch_ctes(entry_filter: str) -> str:
    return f"""{BATCH_ENTRIES},
    batch AS (
        SELECT place, target_own, target_obj,
               min(place) FILTER ({entry_filter} AND NOT usable) OVER () AS stop,
               CASE WHEN NOT ({entry_filter}) THEN 'inactive' WHEN place = stop THEN 'failed'
                    WHEN place > stop THEN 'not_run' ELSE 'loaded' END AS status,
               if(status = 'loaded', s.n, 0) AS num_inserted, if(status = 'loaded', t.stale_n, 0) AS num_deleted,
               t.n + num_inserted - num_deleted AS rows_after,
               (t.qty + if(status = 'loaded', s.qty - t.stale_qty, 0))::BIGINT AS qty_after
        FROM entries JOIN sources s USING (place) JOIN targets t USING (place)
    )"""


def _logged_steps_sql(entry_filter: str) -> str:
    return f"""
    WITH {_batch_ctes(entry_filter)},
    steps AS (
        SELECT 0 AS log_no, place, upper(target_own) AS load_owner, upper(target_obj) AS load_object,
               num_inserted, num_deleted, if(status = 'loaded', 'Y', 'N') AS is_success
        FROM batch WHERE status IN ('loaded', 'failed')
        UNION ALL
        SELECT log_no, 0, 'LOADER', load_object, 0, {_EXPIRED_COUNT}, 'Y'
        FROM ({_LOG_TIMES}) WHERE 'failed' NOT IN (SELECT status FROM batch)
    )
    SELECT (row_number() OVER (ORDER BY log_no, place))::INTEGER AS step_no, * EXCLUDE (log_no, place)
    FROM steps"""


ALIGN_TO_TARGET = """
    SELECT move_id, revision::BIGINT AS revision, moved_at::DATE AS moved_at, lot_id::VARCHAR AS lot_id,
           qty::DECIMAL(12, 0) AS qty, round(unit_cost, 1)::DECIMAL(12, 1) AS unit_cost, move_state
    FROM source_rows"""

LOAD_REFRESH = SOURCE_MOVES

LOAD_APPEND = f"{TARGET_MOVES} UNION ALL {SOURCE_MOVES}"

LOAD_PURGE_APPEND = f"""
    {TARGET_MOVES} WHERE (moved_at < TIMESTAMP '2023-11-02 15:00') IS NOT TRUE UNION ALL {SOURCE_MOVES}"""

LOAD_HIGH_WATER = f"""
    WITH survivors AS ({TARGET_MOVES} WHERE (moved_at >= TIMESTAMP '2024-01-17') IS NOT TRUE)
    SELECT * FROM survivors
    UNION ALL {SOURCE_MOVES} WHERE moved_at > (SELECT coalesce(max(moved_at), '-infinity') FROM survivors)"""

LOAD_UPSERT = f"""
    SELECT DISTINCT ON (move_id) * EXCLUDE (is_new),
           CASE WHEN NOT is_new THEN 'kept' WHEN move_id IN (SELECT move_id FROM target_rows) THEN 'updated'
                ELSE 'inserted' END AS merge_action
    FROM (SELECT {MOVE_SELECT_LIST}, false AS is_new FROM target_rows UNION ALL SELECT {MOVE_SELECT_LIST}, true FROM source_rows)
    ORDER BY move_id, revision DESC, is_new"""

RETENTION_PURGE = (
    f"{TARGET_MOVES} WHERE (moved_at < TIMESTAMP '2023-12-17') IS NOT TRUE"
)

LOAD_WITH_QUARANTINE = """
    SELECT move_id, revision, count(*) AS copies,
           CASE WHEN moved_at IS NULL THEN 'no_time'
                WHEN move_state NOT IN ('DONE', 'OPEN', 'HELD', 'SCRAP') THEN 'bad_state'
                WHEN qty < 0 THEN 'negative_qty'
                WHEN strlen(note) > 500 THEN 'long_note'
                WHEN step_id IS NOT NULL AND id IS NULL THEN 'unknown_step'
                ELSE 'loaded' END AS verdict
    FROM source_rows LEFT JOIN yield_nodes ON id = step_id GROUP BY ALL"""

LOAD_BATCH = (
    "WITH "
    + _batch_ctes("is_active = 'Y'")
    + " SELECT * EXCLUDE (place, stop) FROM batch"
)

LOAD_METRICS = _logged_steps_sql("is_active = 'Y'")

LOAD_CATEGORY = _logged_steps_sql("is_active = 'Y' AND load_category = 'SNAPSHOT'")

_GRIND_MOVES_FILTER = (
    "upper(target_own) = 'WORKS' AND upper(target_obj) = 'GRIND_MOVES'"
)

LOAD_ONE_TARGET = f"""
    WITH {BATCH_ENTRIES}, chosen AS (SELECT place FROM entries WHERE usable AND {_GRIND_MOVES_FILTER})
    {TARGET_MOVES} WHERE {_GRIND_MOVES_FILTER}
    EXCEPT ALL SELECT {MOVE_SELECT_LIST} FROM ({_stale_flagged_rows_sql("target")}) JOIN chosen USING (place) WHERE stale
    UNION ALL SELECT {MOVE_SELECT_LIST} FROM ({_stale_flagged_rows_sql("source")}) JOIN chosen USING (place)"""

LOG_CLEANUP = f"""
    SELECT load_object, {_EXPIRED_COUNT} AS num_deleted, coalesce(len(times), 0) - num_deleted AS rows_kept,
           list_min([t FOR t IN times IF t >= {_LOG_CUTOFF}]) AS oldest_kept
    FROM ({_LOG_TIMES})"""

LOAD_RECONCILE = f"""
    WITH entries AS (SELECT *, row_number() OVER (ORDER BY target_own, target_obj) AS place FROM batch_conf),
    sources AS (SELECT place, {MOVE_SELECT_LIST} FROM entries c JOIN source_rows r ON {_table_match_sql("source")}),
    targets AS (SELECT place, {MOVE_SELECT_LIST} FROM entries c JOIN target_rows r ON {_table_match_sql("target")}),
    marks AS (
        SELECT place, 'source' AS mark FROM sources
        UNION ALL SELECT place, 'target' FROM targets
        UNION ALL SELECT place, 'both' FROM (FROM sources INTERSECT ALL FROM targets)
        UNION ALL SELECT place, 'missing'
                  FROM (SELECT place, move_id FROM sources EXCEPT SELECT place, move_id FROM targets)
    )
    SELECT target_own, target_obj, count(*) FILTER (mark = 'source') AS source_count,
           count(*) FILTER (mark = 'target') AS target_count, count(*) FILTER (mark = 'both') AS "matched",
           source_count - "matched" AS only_source, target_count - "matched" AS only_target,
           count(*) FILTER (mark = 'missing') AS moves_missing
    FROM entries LEFT JOIN marks USING (place) GROUP BY target_own, target_obj"""

LOAD_WAREHOUSE_LAYERS = """
    SELECT step_id, moved_at::DATE AS move_day, count(*) AS num_moves, coalesce(sum(qty), 0)::BIGINT AS qty_sum,
           (coalesce(sum(qty), 0)::DECIMAL(20, 0) * any_value(yield))::DECIMAL(24, 2) AS good_qty
    FROM (SELECT DISTINCT ON (move_id) * FROM source_rows ORDER BY move_id, revision DESC)
    LEFT JOIN yield_nodes ON id = step_id GROUP BY step_id, move_day"""
