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
sums AS (
    SELECT item, area, year, sum(units) AS units FROM class_facts GROUP BY item, area, year
),
st_keys AS (SELECT DISTINCT item, area FROM sums),
state_series AS (
    SELECT k.item, k.area, list(coalesce(s.units, 0.0) ORDER BY y.year) AS "values"
    FROM st_keys k CROSS JOIN range(1992, 2019) y(year)
    LEFT JOIN sums s ON s.item = k.item AND s.area = k.area AND s.year = y.year
    GROUP BY k.item, k.area
)
SELECT item, area, "values" FROM state_series
