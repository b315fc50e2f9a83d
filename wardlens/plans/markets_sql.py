"""DuckDB reference queries for the jobs in ``markets``. They compare all pairs, so use them only on small tables."""

from wardlens.plans.shared_sql import CLEAN, NORMALIZED_HISTORY, IS_ELEVATOR

TOP_LOTS_BY_BOROUGH = f"""
WITH doors AS (
    SELECT upper(borough) AS borough, bbl, incident_address, count(*) AS n
    FROM {CLEAN} WHERE bbl IS NOT NULL AND borough IS NOT NULL GROUP BY 1, 2, 3
), lots AS (
    SELECT borough, bbl, sum(n)::BIGINT AS complaints,
        first(incident_address ORDER BY n DESC, incident_address) FILTER (incident_address IS NOT NULL) AS address
    FROM doors GROUP BY 1, 2
)
SELECT borough, (row_number() OVER ranking)::INTEGER AS place, bbl, address, complaints,
    sum(complaints) OVER ranking / sum(complaints) OVER (PARTITION BY borough) AS cumulative_share
FROM lots WINDOW ranking AS (PARTITION BY borough ORDER BY complaints DESC, bbl) QUALIFY place <= 20
"""

CROSS_SELL_TYPES = f"""
WITH used AS (
    SELECT * FROM {NORMALIZED_HISTORY} WHERE bbl IS NOT NULL AND created_date IS NOT NULL
), visits AS (
    SELECT row_number() OVER () AS visit, bbl AS lot, created_date AS visited FROM used WHERE {IS_ELEVATOR}
), others AS (
    SELECT row_number() OVER () AS request, * FROM used WHERE NOT {IS_ELEVATOR}
)
SELECT complaint_type, count(DISTINCT request) AS type_requests, count(DISTINCT visit) AS visits_met,
    count(DISTINCT lot) AS lots_met, count(DISTINCT visit) / nullif((SELECT count(*) FROM visits), 0) AS attach_rate
FROM others LEFT JOIN visits
    ON lot = bbl AND created_date BETWEEN visited - INTERVAL 168 HOURS AND visited + INTERVAL 168 HOURS
GROUP BY 1
"""

SERVICE_BUNDLES = f"""
WITH items AS (
    SELECT DISTINCT (bbl, year(created_date)) AS basket, if({IS_ELEVATOR}, 'elevator', complaint_type) AS item
    FROM {NORMALIZED_HISTORY} WHERE bbl IS NOT NULL AND created_date IS NOT NULL AND complaint_type IS NOT NULL
), totals AS (
    SELECT count(DISTINCT basket) AS all_baskets, count(*) FILTER (item = 'elevator') AS elevator_baskets FROM items
), others AS (
    SELECT *, basket IN (SELECT basket FROM items WHERE item = 'elevator') AS beside FROM items WHERE item != 'elevator'
), bundles AS (
    SELECT item AS type_1, NULL AS type_2, NULL AS type_3, beside FROM others
    UNION ALL
    SELECT a.item, b.item, NULL, a.beside FROM others a JOIN others b USING (basket) WHERE a.item < b.item
    UNION ALL
    SELECT a.item, b.item, c.item, a.beside FROM others a JOIN others b USING (basket) JOIN others c USING (basket)
    WHERE a.item < b.item AND b.item < c.item
)
SELECT type_1, type_2, type_3, count(*) AS baskets, count(*) FILTER (beside) AS with_elevator,
    with_elevator / elevator_baskets AS confidence, confidence / (baskets / all_baskets) AS lift
FROM bundles, totals GROUP BY 1, 2, 3, all_baskets, elevator_baskets
HAVING with_elevator >= 3 AND with_elevator >= 0.02 * elevator_baskets
"""
