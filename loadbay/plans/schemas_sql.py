"""DuckDB reference queries for the data dictionary and schema jobs."""

TYPED_COLUMNS = r"""
    spelled AS (
        SELECT *, regexp_replace(data_type, '\([0-9]+\)', '', 'g') AS base,
               data_length AS l, data_precision AS p, data_scale AS s
        FROM dict_columns
    ),
    typed AS (
        SELECT * EXCLUDE (base, l, p, s), CASE
            WHEN base = 'CHAR' THEN concat('CHAR(', l, if(char_used = 'C', ' CHAR)', ' BYTE)'))
            WHEN base IN ('VARCHAR2', 'NVARCHAR2', 'NCHAR', 'RAW') OR base = 'UROWID' AND l <> 4000
                THEN concat(base, '(', l, ')')
            WHEN base = 'NUMBER' AND p IS NOT NULL AND s IS NOT NULL THEN concat('NUMBER(', p, ',', s, ')')
            WHEN base IN ('NUMBER', 'FLOAT') AND p IS NOT NULL THEN concat(base, '(', p, ')')
            WHEN base = 'TIMESTAMP' THEN concat('TIMESTAMP(', s, ')')
            WHEN base = 'TIMESTAMP WITH TIME ZONE' THEN concat('TIMESTAMP(', s, ') WITH TIME ZONE')
            WHEN base = 'INTERVAL YEAR TO MONTH' THEN concat('INTERVAL YEAR(', p, ') TO MONTH')
            WHEN base = 'INTERVAL DAY TO SECOND' THEN concat('INTERVAL DAY(', p, ') TO SECOND(', s, ')')
            ELSE base END AS full_data_type
        FROM spelled
    )"""

_USAGE_CTES = f"""{TYPED_COLUMNS},
    kept AS (
        SELECT * FROM typed c
        WHERE owner NOT LIKE 'SYS%' AND owner NOT LIKE 'XDB%' AND EXISTS (
            SELECT 1 FROM dict_objects o
            WHERE o.owner = c.owner AND object_name = table_name AND db_link IS NULL AND object_type LIKE 'TABLE%'
        )
    ),
    usage AS (
        SELECT column_name, full_data_type, count(*) AS num_tabs,
               count(*) OVER (PARTITION BY column_name) AS num_types
        FROM kept GROUP BY column_name, full_data_type
    )"""

_OVERLAP_CTES = """
    visible AS (
        SELECT owner, table_name, column_name, count(*) OVER (PARTITION BY owner, table_name) AS width
        FROM dict_columns WHERE hidden_column = 'NO'
    ),
    shared AS (
        SELECT a.owner AS owner_a, a.table_name AS table_a, b.owner AS owner_b, b.table_name AS table_b,
               count(*) AS num_shared, a.width AS width_a, b.width AS width_b
        FROM visible a JOIN visible b USING (column_name)
        WHERE a.owner <> b.owner OR a.table_name <> b.table_name GROUP BY ALL
    )"""

TYPE_SPECS = f"WITH {TYPED_COLUMNS} SELECT owner, table_name, column_name, full_data_type FROM typed"

TYPE_USAGE = f"WITH {_USAGE_CTES} SELECT * FROM usage"

TYPE_CONFLICTS = f"""
    WITH {_USAGE_CTES},
    shown AS (
        SELECT DISTINCT ON (column_name, full_data_type) column_name, owner, table_name, full_data_type,
               data_type, data_length, data_precision, data_scale, char_used, num_tabs
        FROM kept JOIN usage USING (column_name, full_data_type) ORDER BY owner, table_name
    )
    SELECT a.*, b.owner AS alt_owner, b.table_name AS alt_table_name, b.full_data_type AS alt_full_data_type,
           b.data_type AS alt_data_type, b.data_length AS alt_data_length, b.data_precision AS alt_data_precision,
           b.data_scale AS alt_data_scale, b.char_used AS alt_char_used, b.num_tabs AS alt_num_tabs
    FROM shown a JOIN shown b USING (column_name)
    WHERE (-a.num_tabs, a.table_name, a.owner) < (-b.num_tabs, b.table_name, b.owner)"""

TYPE_FIX_PLAN = f"""
    WITH {_USAGE_CTES},
    leaders AS (
        SELECT * FROM usage WHERE num_types > 1 QUALIFY num_tabs = max(num_tabs) OVER (PARTITION BY column_name)
    ),
    goals AS (SELECT column_name, if(count(*) = 1, min(full_data_type), NULL) AS to_type FROM leaders GROUP BY 1),
    own_types AS (SELECT object_name FROM dict_objects WHERE object_type = 'TYPE' AND db_link IS NULL)
    SELECT owner, table_name, column_name, full_data_type AS from_type, to_type,
           CASE WHEN to_type IS NULL THEN 'tie'
                WHEN to_type IN (FROM own_types) OR full_data_type IN (FROM own_types) THEN 'custom'
                ELSE 'retype' END AS fix_action
    FROM kept JOIN goals USING (column_name) WHERE full_data_type IS DISTINCT FROM to_type"""

RETYPE_LOSS_CHECK = r"""
    WITH readings AS (
        SELECT reading, if(regexp_full_match(reading, ' *-?[0-9]+(\.[0-9]+)? *'),
                           try_cast(reading AS DECIMAL(38, 18)), NULL) AS amount
        FROM target_rows
    ),
    tried(column_name, absent, fits, changes) AS (
        SELECT 'qty', qty IS NULL, qty BETWEEN -32768 AND 32767, false FROM target_rows
        UNION ALL
        SELECT 'unit_cost', unit_cost IS NULL, abs(round(unit_cost, 1)) < 1000,
               round(unit_cost, 1) <> unit_cost
        FROM target_rows
        UNION ALL
        SELECT 'reading', reading IS NULL, abs(round(amount, 2)) < 1000000, round(amount, 2) <> amount
        FROM readings
        UNION ALL
        SELECT 'note', note IS NULL, length(note) <= 100, false FROM target_rows
    ),
    trials(column_name, to_type) AS (
        VALUES ('qty', 'smallint'), ('unit_cost', 'decimal(4,1)'), ('reading', 'decimal(8,2)'),
               ('note', 'varchar(100)')
    )
    SELECT column_name, to_type, count(*) FILTER (absent) AS num_null,
           count(*) FILTER (NOT absent AND fits IS NOT TRUE) AS num_failed,
           count(*) FILTER (fits AND changes) AS num_rounded,
           count(*) FILTER (fits AND NOT changes) AS num_exact
    FROM trials LEFT JOIN tried USING (column_name) GROUP BY ALL"""

FIND_TABLES = """
    WITH relations AS (
        SELECT owner, object_name AS table_name, object_type AS table_type, min(comments) AS comments
        FROM dict_objects WHERE db_link IS NULL AND object_type IN ('TABLE', 'VIEW') GROUP BY ALL
    ),
    held AS (SELECT owner, table_name, list(column_name) AS held FROM dict_columns GROUP BY ALL),
    tried AS (
        SELECT unnest([1, 2, 3, 4]) AS search_no, relations.*, unnest([
            held @> ['LOT_ID', 'CREATED_ON', 'TOOL_ID'],
            held @> ['LOT_ID', 'CREATED_ON'] AND owner = 'MART' AND table_type = 'TABLE',
            held @> ['STATE_CODE'] AND starts_with(table_name, 'V_') AND table_type = 'VIEW',
            held @> ['lot_id']
        ]) AS found
        FROM relations JOIN held USING (owner, table_name)
    )
    SELECT * EXCLUDE (found) FROM tried WHERE found"""

FIND_SOURCES_FOR_TARGETS = f"""
    WITH {_OVERLAP_CTES}
    SELECT target_own, target_obj, owner_b AS owner, table_b AS table_name, width_b - width_a AS extra_columns,
           source_db IS NULL AND upper(source_own) = owner_b AND upper(source_obj) = table_b AS is_configured
    FROM load_conf JOIN shared ON upper(target_own) = owner_a AND upper(target_obj) = table_a
    WHERE num_shared = width_a"""

APPROX_SIMILAR_TABLES = f"""
    WITH {_OVERLAP_CTES}
    SELECT * EXCLUDE (width_a, width_b), num_shared / (width_a + width_b - num_shared) AS similarity
    FROM shared
    WHERE (owner_a, table_a) < (owner_b, table_b) AND 5 * num_shared >= 4 * (width_a + width_b - num_shared)"""
