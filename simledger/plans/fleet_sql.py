"""Reference SQL (DuckDB dialect) for the fleet pipelines, written the direct way.

Each constant is a complete query over views named after the input tables, for as_of
2026-12-15.  The ownership window is a plain range join of links against month ends and the
as-of state a plain join and rank, so they check the expanded and running-maximum plans that the
library runs on Spark.
"""

MONTHS_CTE = """
months AS (
    SELECT CAST(m AS DATE) AS month, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS month_end
    FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2026-11-01', INTERVAL 1 MONTH) AS g(m)
)"""

SIM_PARTS_CTE = """
sim_parts AS (
    SELECT CASE pt.name
               WHEN 'Aeris SIM' THEN 'Aeris'
               WHEN 'Eseye Embedded SIM' THEN 'Eseye'
               WHEN 'Wireless Logic Intelligent Solution SIM' THEN 'Intelligent'
               WHEN 'Vodafone SIM' THEN 'Vodafone'
               ELSE 'WL' END AS sim,
           fp.product_imei
    FROM fitted_parts fp JOIN part_types pt ON fp.part_type_id = pt.part_type_id
    WHERE pt.part_type_category_id = 32
)"""

CANDIDATES_CTE = f"""{MONTHS_CTE},{SIM_PARTS_CTE},
named_links AS (
    SELECT l.*, e.name AS entity
    FROM entity_links l LEFT JOIN entities e ON l.entity_id = e.entity_id
    WHERE e.name IS NULL OR e.name <> 'Sunline Energy All'
),
candidates AS (
    SELECT m.month, l.product_imei, l.link_id, l.entity_id, l.entity, p.sim, l.date_added, l.date_removed
    FROM named_links l
    JOIN months m
      ON l.date_added < m.month_end AND m.month_end < COALESCE(l.date_removed, TIMESTAMP '2100-12-31')
    LEFT JOIN sim_parts p ON p.product_imei = l.product_imei
)"""

RANKED_CTE = f"""{CANDIDATES_CTE},
tiered AS (
    SELECT *, CASE entity
                  WHEN 'Unknown Entity' THEN 4
                  WHEN 'Cellforge Recycling' THEN 3
                  WHEN 'Fleet Engineering' THEN 2
                  WHEN 'Fleet Asia' THEN 1
                  ELSE 0 END AS tier
    FROM candidates
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY month, product_imei
                              ORDER BY tier, date_added DESC, entity_id NULLS LAST, sim NULLS LAST, link_id) AS rn,
           count(*) OVER (PARTITION BY month, product_imei, tier) AS tier_rows,
           count(*) OVER (PARTITION BY month, product_imei) AS n_candidates
    FROM tiered
),
owners AS (
    SELECT month, product_imei, link_id, entity_id, entity, sim, date_added
    FROM ranked WHERE rn = 1 AND (tier = 0 OR tier_rows = 1)
)"""

STATES_CTE = f"""{MONTHS_CTE},
state_rank AS (
    SELECT m.month, s.product_imei, s.state_id, s.current_state_type, s.created_at,
           row_number() OVER (PARTITION BY m.month, s.product_imei ORDER BY s.state_id DESC) AS rn
    FROM device_states s JOIN months m ON s.created_at < m.month_end
),
latest_states AS (
    SELECT r.month, r.product_imei, r.state_id, r.current_state_type, r.created_at, st.name AS state
    FROM state_rank r LEFT JOIN state_types st ON st.state_type_id = r.current_state_type
    WHERE r.rn = 1
)"""

SIM_PART_EXTRACT_SQL = f"WITH {SIM_PARTS_CTE.strip()} SELECT sim, product_imei FROM sim_parts"

OWNER_CANDIDATES_SQL = f"WITH {CANDIDATES_CTE.strip()} SELECT * FROM candidates"

RESOLVE_OWNER_SQL = f"WITH {RANKED_CTE.strip()} SELECT * FROM owners"

MULTI_OWNER_DEVICES_SQL = f"""WITH {CANDIDATES_CTE.strip()}
SELECT month, product_imei, count(*) AS candidates, count(DISTINCT entity) AS entities
FROM candidates GROUP BY month, product_imei HAVING count(*) >= 2"""

DEVICES_EMPTIED_BY_OWNER_RULE_SQL = f"""WITH {RANKED_CTE.strip()}
SELECT month, product_imei, n_candidates AS candidates, tier AS top_tier, tier_rows AS top_tier_rows
FROM ranked WHERE rn = 1 AND tier > 0 AND tier_rows > 1"""

LATEST_STATE_AS_OF_SQL = f"WITH {STATES_CTE.strip()} SELECT * FROM latest_states"

SNAPSHOT_CTE = f"""{RANKED_CTE},
state_rank AS (
    SELECT m.month, s.product_imei, s.current_state_type,
           row_number() OVER (PARTITION BY m.month, s.product_imei ORDER BY s.state_id DESC) AS rn
    FROM device_states s JOIN months m ON s.created_at < m.month_end
),
snapshot AS (
    SELECT o.month, o.product_imei, o.entity, o.sim, d.imsi, d.iccid, pt.name AS product, st.name AS state
    FROM owners o
    JOIN devices d ON d.product_imei = o.product_imei
    LEFT JOIN product_types pt ON pt.product_type_id = d.product_type_id
    LEFT JOIN state_rank r ON r.month = o.month AND r.product_imei = o.product_imei AND r.rn = 1
    LEFT JOIN state_types st ON st.state_type_id = r.current_state_type
)"""

DEVICE_MONTH_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE.strip()} SELECT * FROM snapshot"

ENTITY_FLEET_BY_MONTH_SQL = f"""WITH {SNAPSHOT_CTE.strip()}
SELECT month, entity, sim, count(*) AS devices FROM snapshot GROUP BY ALL"""

STATE_MIX_BY_MONTH_SQL = f"""WITH {SNAPSHOT_CTE.strip()}
SELECT month, state, product, count(*) AS devices FROM snapshot GROUP BY ALL"""

OWNER_TRANSFERS_SQL = f"""WITH {SNAPSHOT_CTE.strip()}
SELECT cur.month, cur.product_imei, prev.entity AS previous_entity, cur.entity
FROM snapshot cur JOIN snapshot prev
  ON prev.product_imei = cur.product_imei AND CAST(prev.month + INTERVAL 1 MONTH AS DATE) = cur.month
WHERE cur.entity IS DISTINCT FROM prev.entity"""

LATE_STATE_ENTRIES_SQL = """
WITH s AS (SELECT * FROM device_states WHERE created_at IS NOT NULL),
agg AS (
    SELECT product_imei, max(state_id) AS max_id, max(created_at) AS newest_at FROM s GROUP BY product_imei
)
SELECT a.product_imei, a.max_id, s.created_at AS max_id_created_at, a.newest_at
FROM agg a JOIN s ON s.product_imei = a.product_imei AND s.state_id = a.max_id
WHERE s.created_at < a.newest_at"""

DELETED_DEVICES_SQL = """
WITH ids AS (
    SELECT product_imei FROM entity_links UNION SELECT product_imei FROM device_states
    UNION SELECT product_imei FROM fitted_parts
)
SELECT i.product_imei,
       (SELECT count(*) FROM entity_links l WHERE l.product_imei = i.product_imei) AS links,
       (SELECT count(*) FROM device_states s WHERE s.product_imei = i.product_imei) AS states,
       (SELECT count(*) FROM fitted_parts p WHERE p.product_imei = i.product_imei) AS parts
FROM ids i
WHERE i.product_imei IS NOT NULL AND i.product_imei NOT IN (SELECT product_imei FROM devices)"""

DEVICES_WITH_SEVERAL_SIMS_SQL = f"""WITH {SIM_PARTS_CTE.strip()}
SELECT product_imei, count(*) AS sim_parts, list_sort(list_distinct(list(sim))) AS suppliers
FROM sim_parts GROUP BY product_imei HAVING count(*) >= 2"""

SHARED_SIM_IDENTIFIERS_SQL = """
SELECT 'imsi' AS kind, imsi AS value, count(*) AS devices, list_sort(list(product_imei)) AS imeis
FROM devices WHERE imsi IS NOT NULL GROUP BY imsi HAVING count(*) >= 2
UNION ALL
SELECT 'iccid', iccid, count(*), list_sort(list(product_imei))
FROM devices WHERE iccid IS NOT NULL GROUP BY iccid HAVING count(*) >= 2"""

OWNERSHIP_LINK_ISSUES_SQL = """
WITH d AS (
    SELECT product_imei, entity_id, date_added, date_removed FROM entity_links
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT link_id, product_imei, 'null_added' AS issue FROM entity_links WHERE date_added IS NULL
UNION ALL
SELECT link_id, product_imei, 'reversed' FROM entity_links WHERE date_removed IS NOT NULL AND date_removed <= date_added
UNION ALL
SELECT link_id, product_imei, 'null_entity' FROM entity_links WHERE entity_id IS NULL
UNION ALL
SELECT link_id, product_imei, 'unknown_entity' FROM entity_links
WHERE entity_id IS NOT NULL AND entity_id NOT IN (SELECT entity_id FROM entities WHERE entity_id IS NOT NULL)
UNION ALL
SELECT l.link_id, l.product_imei, 'duplicate' FROM entity_links l JOIN d
  ON l.product_imei IS NOT DISTINCT FROM d.product_imei AND l.entity_id IS NOT DISTINCT FROM d.entity_id
 AND l.date_added IS NOT DISTINCT FROM d.date_added AND l.date_removed IS NOT DISTINCT FROM d.date_removed"""

OWNER_TIE_CASES_SQL = f"""WITH {RANKED_CTE.strip()},
first AS (SELECT month, product_imei, entity_id, sim, date_added FROM ranked WHERE rn = 1 AND tier = 0),
ties AS (
    SELECT f.month, f.product_imei, count(*) AS tied, count(DISTINCT t.entity_id) AS distinct_entities
    FROM first f JOIN tiered t
      ON t.month = f.month AND t.product_imei = f.product_imei AND t.tier = 0 AND t.date_added = f.date_added
    GROUP BY f.month, f.product_imei
)
SELECT f.month, f.product_imei, ties.tied, ties.distinct_entities, f.entity_id, f.sim
FROM first f JOIN ties ON ties.month = f.month AND ties.product_imei = f.product_imei
WHERE ties.tied >= 2"""

STREAMED_LATEST_STATE_SQL = """
SELECT s.product_imei, s.state_id, s.current_state_type, s.created_at, st.name AS state
FROM (SELECT *, row_number() OVER (PARTITION BY product_imei ORDER BY state_id DESC) AS rn FROM device_states) s
LEFT JOIN state_types st ON st.state_type_id = s.current_state_type
WHERE s.rn = 1"""

FLEET_EXTRACT_SQL = """
SELECT link_id, product_imei, entity_id,
       strftime(date_added, '%Y-%m-%dT%H:%M:%S') AS date_added, strftime(date_removed, '%Y-%m-%dT%H:%M:%S') AS date_removed
FROM entity_links"""

# Each span between two neighbouring link bounds is ranked by itself; equal neighbours are then joined.
OWNER_HISTORY_SQL = f"""WITH {SIM_PARTS_CTE.strip()},
links AS (
    SELECT l.*, e.name AS entity, p.sim, COALESCE(l.date_removed, TIMESTAMP '2100-12-31') AS until,
           CASE e.name WHEN 'Unknown Entity' THEN 4 WHEN 'Cellforge Recycling' THEN 3 WHEN 'Fleet Engineering' THEN 2
                       WHEN 'Fleet Asia' THEN 1 ELSE 0 END AS tier
    FROM entity_links l LEFT JOIN entities e ON l.entity_id = e.entity_id LEFT JOIN sim_parts p ON p.product_imei = l.product_imei
    WHERE e.name IS DISTINCT FROM 'Sunline Energy All' AND l.date_added < COALESCE(l.date_removed, TIMESTAMP '2100-12-31')
),
bounds AS (SELECT product_imei, date_added AS t FROM links UNION SELECT product_imei, until FROM links),
middles AS (
    SELECT b.product_imei, b.t AS a, (SELECT min(c.t) FROM bounds c WHERE c.product_imei = b.product_imei AND c.t > b.t) AS z
    FROM bounds b
),
ranked AS (
    SELECT m.*, l.entity, l.tier,
           row_number() OVER (PARTITION BY m.product_imei, m.a
                              ORDER BY l.tier, l.date_added DESC, l.entity_id NULLS LAST, l.sim NULLS LAST, l.link_id) AS rn,
           count(*) OVER (PARTITION BY m.product_imei, m.a, l.tier) AS tier_rows
    FROM middles m JOIN links l ON l.product_imei = m.product_imei AND l.date_added < m.z AND l.until > m.a
),
owned AS (SELECT * FROM ranked WHERE rn = 1 AND (tier = 0 OR tier_rows = 1)),
starts AS (
    SELECT o.* FROM owned o WHERE NOT EXISTS (
        SELECT 1 FROM owned p WHERE p.product_imei = o.product_imei AND p.z = o.a AND p.entity IS NOT DISTINCT FROM o.entity)
),
ends AS (
    SELECT o.* FROM owned o WHERE NOT EXISTS (
        SELECT 1 FROM owned p WHERE p.product_imei = o.product_imei AND p.a = o.z AND p.entity IS NOT DISTINCT FROM o.entity)
)
SELECT s.product_imei, s.a AS owned_from, nullif(min(e.z), TIMESTAMP '2100-12-31') AS owned_to, s.entity
FROM starts s JOIN ends e ON e.product_imei = s.product_imei AND e.z > s.a
GROUP BY s.product_imei, s.a, s.entity"""
