"""DuckDB reference queries for the hierarchy jobs, using level-by-level traversal."""


def build_descendants_cte(nodes_table: str) -> str:
    """Build the recursive CTE ``down``, with path metrics for every node reachable from a root."""
    return f"""
    down AS (
        SELECT id, 1 AS lvl, id AS root_id, '/' || id AS path, yield::DOUBLE AS product,
               ln(nullif(yield, 0)) AS log_yield, coalesce(yield = 0, false) AS has_zero,
               yield AS stepwise, yield::VARCHAR AS formula
        FROM {nodes_table} WHERE prior_id IS NULL
        UNION ALL
        SELECT n.id, lvl + 1, root_id, path || '/' || n.id, product * n.yield,
               log_yield + ln(nullif(n.yield, 0)), has_zero OR coalesce(n.yield = 0, false),
               round(stepwise * n.yield, 2), formula || '*' || n.yield
        FROM down JOIN {nodes_table} n ON n.prior_id = down.id
    )"""


ANCESTOR_CTES = """
    up AS (
        SELECT id, id AS ancestor_id, prior_id AS above, 0 AS distance, [id] AS visited FROM yield_nodes
        UNION ALL
        SELECT up.id, n.id, n.prior_id, distance + 1, list_append(visited, n.id)
        FROM up JOIN yield_nodes n ON n.id = above WHERE NOT list_contains(visited, n.id)
    ),
    members AS (SELECT id FROM up WHERE above = id),
    repaired AS (
        SELECT id, if(id IN (FROM members), NULL, prior_id) AS prior_id, yield,
               id IN (FROM members) AS was_on_cycle
        FROM yield_nodes
    )"""

_DESCENDANTS_CTE = f"WITH RECURSIVE {build_descendants_cte('yield_nodes')}"
_ROUNDED_PRODUCT = "if(has_zero, NULL, floor(product * 100 + 0.5 + 1e-10) / 100)"
_MEANS_BY_METHOD = f"""
    SELECT unnest(['eval', 'with', 'mult', 'cte']) AS method, count(*) AS num_nodes,
           unnest([count(product), count(product), count({_ROUNDED_PRODUCT}), count(stepwise)]) AS num_values,
           unnest([avg(product), avg(product), avg({_ROUNDED_PRODUCT}), avg(stepwise)]) AS mean_yield
    FROM down"""

HIERARCHY_WALK = f"{_DESCENDANTS_CTE} SELECT id, lvl, root_id, path FROM down"

HIERARCHY_ANCESTORS = (
    f"WITH RECURSIVE {ANCESTOR_CTES} SELECT id, ancestor_id, distance FROM up"
)

HIERARCHY_HEALTH = f"""
    WITH RECURSIVE {ANCESTOR_CTES},
    stops AS (
        SELECT *, CASE WHEN above IS NULL THEN 'rooted'
                       WHEN above NOT IN (SELECT id FROM yield_nodes) THEN 'orphaned'
                       WHEN ancestor_id IN (FROM members) THEN if(distance = 0, 'on_cycle', 'below_cycle')
                  END AS status
        FROM up
    )
    SELECT DISTINCT ON (id) id, status, ancestor_id AS top_id, distance
    FROM stops WHERE status IS NOT NULL ORDER BY id, distance"""

FIND_CYCLES = f"""
    WITH RECURSIVE {ANCESTOR_CTES}
    SELECT id, min(ancestor_id) AS cycle_id, count(*) AS cycle_length
    FROM up WHERE id IN (FROM members) GROUP BY id"""

BREAK_CYCLES = f"WITH RECURSIVE {ANCESTOR_CTES} SELECT * FROM repaired"

PATH_PRODUCT = (
    f"{_DESCENDANTS_CTE} SELECT id, root_id, lvl, product AS yield_to_step FROM down"
)

PATH_PRODUCT_LOG = f"""{_DESCENDANTS_CTE}
    SELECT id, CASE WHEN has_zero THEN 'not_positive' WHEN product IS NULL THEN 'unknown' ELSE 'ok' END AS status,
           log_yield, {_ROUNDED_PRODUCT}::DECIMAL(3, 2) AS yield_to_step
    FROM down"""

PATH_PRODUCT_STEPWISE = (
    f"{_DESCENDANTS_CTE} SELECT id, lvl, stepwise AS yield_to_step FROM down"
)

PATH_PRODUCT_FORMULAS = (
    f"{_DESCENDANTS_CTE} SELECT id, lvl, formula, product AS result FROM down"
)

PATH_PRODUCT_SUMMARY = f"{_DESCENDANTS_CTE} {_MEANS_BY_METHOD}"

HIERARCHY_YIELD_SUMMARY = f"WITH RECURSIVE {ANCESTOR_CTES}, {build_descendants_cte('repaired')} {_MEANS_BY_METHOD}"

SUBTREE_ROLLUP = f"""{_DESCENDANTS_CTE}, {ANCESTOR_CTES},
    leaves AS (SELECT id, product FROM down ANTI JOIN yield_nodes child ON child.prior_id = down.id)
    SELECT ancestor_id AS id, count(*) AS num_nodes, count(leaves.id) AS num_leaves, max(distance) AS height,
           min(product) AS min_end_yield, avg(product) AS avg_end_yield
    FROM up LEFT JOIN leaves ON leaves.id = up.id WHERE up.id IN (SELECT id FROM down) GROUP BY ancestor_id"""
