"""DuckDB reference queries for the move audit jobs."""


def _fields(table: str) -> str:
    """Build a query that unpivots each move's latest revision to one row per compared column."""
    return f"""
        SELECT move_id, unnest(range(1, 9))::INTEGER AS column_no,
               unnest(['MOVED_AT', 'LOT_ID', 'STEP_ID', 'MOVE_STATE', 'QTY', 'UNIT_COST', 'READING', 'NOTE'])
                   AS column_name,
               unnest([strftime(moved_at, '%Y-%m-%d %H:%M:%S'), lot_id::VARCHAR, step_id::VARCHAR, move_state,
                       qty::VARCHAR, unit_cost::VARCHAR, reading, note]) AS shown,
               true AS present
        FROM (SELECT DISTINCT ON (move_id) * FROM {table} ORDER BY move_id, revision DESC)"""


_SNAPSHOT_CTES = (
    f"WITH was AS ({_fields('target_rows')}), now AS ({_fields('source_rows')})"
)

CHANGE_LOG = f"""{_SNAPSHOT_CTES},
    items AS (
        SELECT move_id, column_no,
               CASE WHEN was.present IS NULL THEN 'INSERT' WHEN now.present IS NULL THEN 'DELETE'
                    ELSE 'UPDATE' END AS modification_type,
               if(modification_type = 'UPDATE',
                  column_name || ': ' || coalesce(was.shown, 'NULL') || '>' || coalesce(now.shown, 'NULL'),
                  coalesce(was.shown, now.shown, 'NULL')) AS item
        FROM was FULL JOIN now USING (move_id, column_no, column_name)
        WHERE modification_type <> 'UPDATE' OR was.shown IS DISTINCT FROM now.shown
    )
    SELECT move_id, TIMESTAMP '2024-01-31 15:00' AS modified_on, 'LOADER: batch' AS modified_by,
           'cluster: audit' AS modified_through, modification_type,
           if(modification_type = 'UPDATE', '', move_id || ',') || string_agg(item, ',' ORDER BY column_no)
               AS modifications
    FROM items GROUP BY move_id, modification_type"""

FIELD_CHANGES = f"""{_SNAPSHOT_CTES}
    SELECT move_id, column_name, column_no, was.shown AS old_value, now.shown AS new_value
    FROM was JOIN now USING (move_id, column_no, column_name) WHERE was.shown IS DISTINCT FROM now.shown"""

CHECK_UNIQUE = """
    SELECT lot_id, step_id, moved_at,
           if(lot_id IS NULL OR step_id IS NULL OR moved_at IS NULL, 'null_in_key', 'repeated') AS problem,
           count(*) AS num_rows, count(DISTINCT move_id) AS num_moves
    FROM target_rows GROUP BY ALL HAVING problem = 'null_in_key' OR num_rows > 1"""
