WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY utilization_type, state, ndc, year, quarter
            ORDER BY loaded_at DESC, source_file DESC) AS rn
        FROM utilization
    ) WHERE rn = 1
),
repaired AS (
    SELECT *,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN units_reimbursed ELSE suppression_used END AS flag,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN suppression_used ELSE units_reimbursed END AS units_text
    FROM current_rows
),
facts AS (
    SELECT *, TRY_CAST(units_text AS DOUBLE) AS units
    FROM repaired
    WHERE (flag IS NULL OR flag <> 'true') AND state <> 'XX' AND TRY_CAST(units_text AS DOUBLE) IS NOT NULL
),
keyed AS (
    SELECT (CASE WHEN ndc <> '' AND ltrim(ndc, '0') = '' THEN '0' ELSE ltrim(ndc, '0') END) AS item, state AS area, TRY_CAST(year AS INTEGER) AS year, units FROM facts
),
class_facts AS (
    SELECT * FROM keyed WHERE item IN (SELECT ndc FROM opioid_catalog)
),
sums AS (
    SELECT item, area, year, sum(units) AS units FROM class_facts GROUP BY item, area, year
),
nat_keys AS (SELECT DISTINCT item FROM sums),
nat_cells AS (SELECT item, year, sum(units) AS units FROM sums GROUP BY item, year),
national AS (
    SELECT k.item, list(coalesce(c.units, 0.0) ORDER BY y.year) AS "values"
    FROM nat_keys k CROSS JOIN range(1992, 2019) y(year)
    LEFT JOIN nat_cells c ON c.item = k.item AND c.year = y.year
    GROUP BY k.item
)
SELECT item, "values" FROM national
