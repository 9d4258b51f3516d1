"""DuckDB reference queries for the configuration jobs. These queries apply edits sequentially."""

from loadbay.plans.schemas_sql import TYPED_COLUMNS
from loadbay.sources.tables import CONF_COLUMNS

_COLUMN_NAMES = [name.upper() for name in CONF_COLUMNS]
_COLUMN_VALUES = "[" + ", ".join(f"{name}::VARCHAR" for name in CONF_COLUMNS) + "]"
_CHANGE = "target_own, target_obj, modified_on, modified_by, modified_through"
_CHANGE_ORDER = "ORDER BY modified_on, modified_by, modified_through, modification_type"

VALIDATED_EDITS = """
    checked AS (
        SELECT *, list_count([archive_col_name, archive_col_oper, archive_col_value]) AS purge_parts,
            list_distinct([
                if(list_count([source_own, source_obj, target_own, target_obj, load_order::VARCHAR,
                               load_method, load_category, is_active]) < 8, 'required', NULL),
                if(greatest(strlen(source_db), strlen(source_own), strlen(source_obj), strlen(target_own),
                            strlen(target_obj), strlen(archive_col_name)) > 30
                   OR strlen(archive_col_value) > 100, 'length', NULL),
                if(is_active NOT IN ('Y', 'N'), 'active', NULL),
                if(load_method NOT IN ('REF', 'APD'), 'method', NULL),
                if(load_category NOT IN ('MASTER', 'SNAPSHOT', 'TRACE'), 'category', NULL),
                if(archive_col_oper NOT IN ('<', '>', '<=', '>=', '<>'), 'operator', NULL),
                if(purge_parts IN (1, 2) OR purge_parts = 3 AND load_method = 'REF'
                   OR load_method NOT IN ('REF', 'APD'), 'purge', NULL)
            ]) AS broken,
            CASE WHEN source_db IS NOT NULL AND NOT EXISTS (
                     SELECT 1 FROM dict_objects WHERE object_type = 'DATABASE LINK' AND db_link IS NULL
                        AND starts_with(object_name, upper(source_db))) THEN 'link'
                 WHEN NOT EXISTS (
                     SELECT 1 FROM dict_objects WHERE owner = upper(source_own) AND object_name = upper(source_obj)
                        AND db_link IS NOT DISTINCT FROM upper(source_db)) THEN 'source'
                 WHEN NOT EXISTS (
                     SELECT 1 FROM dict_objects WHERE owner = upper(target_own) AND object_name = upper(target_obj)
                        AND db_link IS NULL) THEN 'target'
            END AS failed_check
        FROM (SELECT DISTINCT * FROM conf_edits)
    ),
    judged AS (
        SELECT *, CASE WHEN target_own IS NULL OR target_obj IS NULL THEN 'no_key'
                       WHEN edit_type <> 'DELETE' AND len(broken) > 0 THEN 'rule'
                       WHEN edit_type = 'INSERT' AND failed_check IS NOT NULL THEN failed_check
                       ELSE 'accepted' END AS verdict
        FROM checked
    )"""

_REPLAY = f"""
    WITH RECURSIVE {VALIDATED_EDITS},
    queue AS MATERIALIZED (
        SELECT *, if(edit_type = 'DELETE', NULL, {_COLUMN_VALUES}) AS wanted,
               row_number() OVER (PARTITION BY target_own, target_obj ORDER BY edited_at, edit_id) AS turn
        FROM judged WHERE verdict = 'accepted'
    ),
    states AS (
        SELECT target_own, target_obj, 0::BIGINT AS turn, false AS applied, NULL::VARCHAR[] AS earlier,
               if(load_order IS NULL, NULL, {_COLUMN_VALUES}) AS entry, NULL::BIGINT AS last_edit_id
        FROM load_conf FULL JOIN (SELECT DISTINCT target_own, target_obj FROM queue) USING (target_own, target_obj)
        UNION ALL
        SELECT s.target_own, s.target_obj, q.turn, (edit_type = 'INSERT') = (entry IS NULL) AS takes, entry,
               if(takes, wanted, entry), if(takes, edit_id, last_edit_id)
        FROM states s JOIN queue q
          ON q.target_own = s.target_own AND q.target_obj = s.target_obj AND q.turn = s.turn + 1
    )"""

_FIELD_CHANGE_CTES = rf"""
    pieces AS (
        SELECT *, string_split(regexp_replace(modifications, ',({"|".join(_COLUMN_NAMES)}): ', chr(1) || '\1: ', 'g'),
                               chr(1)) AS pieces
        FROM conf_log WHERE modification_type = 'UPDATE'
    ),
    bodies AS (
        SELECT *, split_part(piece, ':', 1) AS column_name, piece[len(column_name) + 3:] AS body,
               if(column_name = 'ARCHIVE_COL_OPER', '^(NULL|<|>|<=|>=|<>)>(NULL|<|>|<=|>=|<>)$',
                  '(?s)^([^>]*)>(.*)$') AS form
        FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1)::INTEGER AS item_no FROM pieces)
    ),
    items AS (
        SELECT {_CHANGE}, modification_type, item_no, column_name,
               if(regexp_matches(body, form), nullif(regexp_extract(body, form, 1), 'NULL'), NULL) AS old_value,
               if(regexp_matches(body, form), nullif(regexp_extract(body, form, 2), 'NULL'), NULL) AS new_value
        FROM bodies
    )"""

CHECK_ROWS = f"""
    WITH {VALIDATED_EDITS} SELECT edit_id, unnest(broken) AS rule_name FROM judged WHERE edit_type <> 'DELETE'"""

CHECK_REFERENCES = f"""
    WITH {VALIDATED_EDITS}
    SELECT edit_id, target_own, target_obj, failed_check
    FROM judged WHERE edit_type = 'INSERT' AND failed_check IS NOT NULL"""

CHECK_SOURCES = """
    SELECT target_own, target_obj, source_db, source_own, source_obj,
           CASE WHEN count(status) = 0 THEN 'missing' WHEN bool_or(status = 'VALID') THEN 'valid'
                WHEN source_db IS NULL THEN 'invalid_local' ELSE 'invalid_remote' END AS source_status,
           is_active = 'Y' AND source_status <> 'valid' AS blocks_batch
    FROM load_conf LEFT JOIN dict_objects
      ON object_type IN ('TABLE', 'VIEW') AND owner = upper(source_own) AND object_name = upper(source_obj)
     AND db_link IS NOT DISTINCT FROM upper(source_db)
    GROUP BY target_own, target_obj, source_db, source_own, source_obj, is_active"""

_COLUMN_LIST_AGG = (
    "string_agg(t.column_name, ',' ORDER BY t.column_id NULLS LAST, t.column_name)"
)

LOAD_COLUMN_CHECK = f"""
    WITH {TYPED_COLUMNS}, visible AS (SELECT * FROM typed WHERE hidden_column = 'NO')
    SELECT target_own, target_obj, {_COLUMN_LIST_AGG} AS column_list,
           {_COLUMN_LIST_AGG} FILTER (s.column_name IS NULL) AS missing_columns,
           {_COLUMN_LIST_AGG} FILTER (s.full_data_type <> t.full_data_type) AS retyped_columns,
           column_list IS NOT NULL AND missing_columns IS NULL AS can_load
    FROM load_conf
    LEFT JOIN visible t ON t.owner = upper(target_own) AND t.table_name = upper(target_obj)
    LEFT JOIN visible s
      ON s.owner = upper(source_own) AND s.table_name = upper(source_obj) AND s.column_name = t.column_name
    WHERE source_db IS NULL GROUP BY target_own, target_obj"""

LOAD_LINEAGE = """
    WITH RECURSIVE entries AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY load_category, load_order, target_own, target_obj) AS place
        FROM load_conf
    ),
    feeds AS MATERIALIZED (
        SELECT e.place, u.place AS feeder
        FROM entries e JOIN entries u ON e.source_own = u.target_own AND e.source_obj = u.target_obj
        WHERE e.source_db IS NULL
    ),
    chains AS (
        SELECT place, feeder, [feeder] AS visited FROM feeds
        UNION ALL
        SELECT c.place, f.feeder, list_append(visited, f.feeder)
        FROM chains c JOIN feeds f ON f.place = c.feeder WHERE NOT list_contains(visited, f.feeder)
    )
    SELECT e.target_own, e.target_obj, u.target_own AS upstream_own, u.target_obj AS upstream_obj,
           len(visited)::INTEGER AS distance, u.is_active AS upstream_active, u.place > e.place AS runs_later
    FROM chains c JOIN entries e ON e.place = c.place JOIN entries u ON u.place = feeder"""

_UNPACKED_COLUMNS = ", ".join(
    f"entry[{index}] AS {name}" for index, name in enumerate(CONF_COLUMNS, start=1)
)

CONF_APPLY_EDITS = f"""{_REPLAY},
    ends AS (SELECT DISTINCT ON (target_own, target_obj) entry, last_edit_id FROM states ORDER BY turn DESC)
    SELECT * REPLACE (load_order::BIGINT AS load_order),
           count(*) OVER (PARTITION BY load_method, load_order) > 1 AS order_clash
    FROM (SELECT {_UNPACKED_COLUMNS}, last_edit_id FROM ends WHERE entry IS NOT NULL)"""

CONF_AUDIT_TRAIL = f"""{_REPLAY}
    SELECT edit_id, target_own, target_obj, edited_at AS modified_on,
           concat(db_user, ': ', os_user)[:100] AS modified_by,
           concat(host_name, ': ', module_name)[:100] AS modified_through, edit_type AS modification_type,
           nullif(array_to_string(if(
               edit_type = 'UPDATE',
               [{_COLUMN_NAMES}[n] || ': ' || coalesce(earlier[n], 'NULL') || '>' || coalesce(entry[n], 'NULL')
                FOR n IN range(1, 13) IF earlier[n] IS DISTINCT FROM entry[n]],
               [coalesce(part, 'NULL') FOR part IN coalesce(entry, earlier)]
           ), ','), '') AS modifications
    FROM states JOIN queue USING (target_own, target_obj, turn) WHERE applied"""

CONF_EDIT_VERDICTS = f"""{_REPLAY}
    SELECT edit_id, edited_at, edit_type, target_own, target_obj, verdict FROM judged WHERE verdict <> 'accepted'
    UNION ALL
    SELECT edit_id, edited_at, edit_type, target_own, target_obj,
           CASE WHEN applied THEN 'applied' WHEN edit_type = 'INSERT' THEN 'exists' ELSE 'absent' END
    FROM states JOIN queue USING (target_own, target_obj, turn)"""

CONF_LOG_FIELDS = (
    f"WITH {_FIELD_CHANGE_CTES} SELECT * EXCLUDE (modification_type) FROM items"
)


def _first_old_value_sql(column: str) -> str:
    """Build SQL for a column's earliest old value in a group, or its current value if it has no changes."""
    old_values = f"list(old_value {_CHANGE_ORDER}, item_no) FILTER (column_name = '{column.upper()}')"
    return f"coalesce({old_values}, [any_value(c.{column})::VARCHAR])[1]"


CONF_AS_OF = f"""
    WITH {_FIELD_CHANGE_CTES},
    olds AS (
        SELECT * FROM items
        UNION ALL BY NAME
        SELECT {_CHANGE}, modification_type, unnest({_COLUMN_NAMES[5:9]}) AS column_name,
               nullif(unnest(string_split(modifications, ',')[6:9]), 'NULL') AS old_value
        FROM conf_log WHERE modification_type = 'DELETE' AND modifications IS NOT NULL
        UNION ALL BY NAME
        SELECT {_CHANGE}, modification_type FROM conf_log
    )
    SELECT target_own, target_obj, try_cast({_first_old_value_sql("load_order")} AS BIGINT) AS load_order,
           {_first_old_value_sql("load_method")} AS load_method, {_first_old_value_sql("load_category")} AS load_category,
           {_first_old_value_sql("is_active")} AS is_active, count(c.load_order) > 0 AS still_exists
    FROM load_conf c
    FULL JOIN (SELECT * FROM olds WHERE modified_on > TIMESTAMP '2023-12-01') USING (target_own, target_obj)
    GROUP BY 1, 2 HAVING first(modification_type {_CHANGE_ORDER}) IS DISTINCT FROM 'INSERT'"""

RUN_CONF_IN_FORCE = f"""
    WITH {_FIELD_CHANGE_CTES}
    SELECT load_inst, load_owner, load_object, is_success,
           {_first_old_value_sql("load_method")} AS load_method, {_first_old_value_sql("is_active")} AS is_active
    FROM run_log JOIN load_conf c ON c.target_own = load_owner AND c.target_obj = load_object
    LEFT JOIN items i ON i.target_own = load_owner AND i.target_obj = load_object AND modified_on > load_inst
    GROUP BY 1, 2, 3, 4"""

CONF_CHANGE_IMPACT = f"""
    WITH {_FIELD_CHANGE_CTES},
    around AS (
        SELECT {_CHANGE}, old_value AS old_method, new_value AS new_method,
               (list(elapsed_us / 1e6 ORDER BY load_inst DESC) FILTER (load_inst < modified_on))[:5] AS earlier,
               (list(elapsed_us / 1e6 ORDER BY load_inst) FILTER (load_inst >= modified_on))[:5] AS later
        FROM items LEFT JOIN run_log
          ON load_owner = target_own AND load_object = target_obj AND is_success = 'Y' AND elapsed_us IS NOT NULL
        WHERE column_name = 'LOAD_METHOD' GROUP BY ALL
    )
    SELECT * EXCLUDE (earlier, later), coalesce(len(earlier), 0) AS runs_before,
           coalesce(len(later), 0) AS runs_after, list_avg(earlier) AS avg_sec_before,
           list_avg(later) AS avg_sec_after, avg_sec_after / nullif(avg_sec_before, 0) AS ratio
    FROM around"""
