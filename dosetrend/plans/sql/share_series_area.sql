WITH repaired AS (
    SELECT *,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN units_reimbursed ELSE suppression_used END AS flag,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN suppression_used ELSE units_reimbursed END AS units_text
    FROM utilization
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
op_sums AS (
    SELECT item, area, year, sum(units) AS units FROM class_facts GROUP BY item, area, year
),
op_keys AS (SELECT DISTINCT area FROM op_sums),
op_cells AS (SELECT area, year, sum(units) AS units FROM op_sums GROUP BY area, year),
op_area AS (
    SELECT k.area, list(coalesce(c.units, 0.0) ORDER BY y.year) AS "values"
    FROM op_keys k CROSS JOIN range(1992, 2019) y(year)
    LEFT JOIN op_cells c ON c.area = k.area AND c.year = y.year
    GROUP BY k.area
),
totals AS (SELECT area, "values", list_reduce("values", lambda a, b: a + b) AS total FROM op_area)
SELECT area, list_transform("values", lambda v: CASE WHEN total = 0 THEN NULL ELSE v / total * 100 END) AS "values" FROM totals
