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
    SELECT (CASE WHEN labeler_code <> '' AND ltrim(labeler_code, '0') = '' THEN '0' ELSE ltrim(labeler_code, '0') END) || (CASE WHEN product_code <> '' AND ltrim(product_code, '0') = '' THEN '0' ELSE ltrim(product_code, '0') END) || (CASE WHEN package_size <> '' AND ltrim(package_size, '0') = '' THEN '0' ELSE ltrim(package_size, '0') END) AS item,
        state AS area, TRY_CAST(year AS INTEGER) AS year, units
    FROM facts
),
class_facts AS (
    SELECT * FROM keyed WHERE item IN (SELECT replace(ndc_package_code, '-', '') FROM ndc_directory)
),
nop_sums AS (
    SELECT item, area, year, sum(units) AS units FROM class_facts GROUP BY item, area, year
),
nop_keys AS (SELECT DISTINCT area FROM nop_sums),
nop_cells AS (SELECT area, year, sum(units) AS units FROM nop_sums GROUP BY area, year),
nop_area AS (
    SELECT k.area, list(coalesce(c.units, 0.0) ORDER BY y.year) AS "values"
    FROM nop_keys k CROSS JOIN range(1992, 2019) y(year)
    LEFT JOIN nop_cells c ON c.area = k.area AND c.year = y.year
    GROUP BY k.area
)
SELECT area, "values" FROM nop_area
