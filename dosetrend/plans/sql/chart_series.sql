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
op_keyed AS (
    SELECT (CASE WHEN ndc <> '' AND ltrim(ndc, '0') = '' THEN '0' ELSE ltrim(ndc, '0') END) AS item, TRY_CAST(year AS INTEGER) AS year, units FROM facts
    WHERE (CASE WHEN ndc <> '' AND ltrim(ndc, '0') = '' THEN '0' ELSE ltrim(ndc, '0') END) IN (SELECT ndc FROM opioid_catalog)
),
nop_keyed AS (
    SELECT (CASE WHEN labeler_code <> '' AND ltrim(labeler_code, '0') = '' THEN '0' ELSE ltrim(labeler_code, '0') END) || (CASE WHEN product_code <> '' AND ltrim(product_code, '0') = '' THEN '0' ELSE ltrim(product_code, '0') END) || (CASE WHEN package_size <> '' AND ltrim(package_size, '0') = '' THEN '0' ELSE ltrim(package_size, '0') END) AS item,
        TRY_CAST(year AS INTEGER) AS year, units FROM facts
),
nop_class AS (
    SELECT * FROM nop_keyed WHERE item IN (SELECT replace(ndc_package_code, '-', '') FROM ndc_directory)
),
all_facts AS (
    SELECT 'opioid' AS class, * FROM op_keyed UNION ALL SELECT 'nonopioid' AS class, * FROM nop_class
),
cells AS (SELECT class, item, year, sum(units) AS units FROM all_facts GROUP BY ALL),
keys AS (SELECT DISTINCT class, item FROM cells)
SELECT k.class, k.item, list(coalesce(c.units, 0.0) ORDER BY y.year) AS "values"
FROM keys k CROSS JOIN range(1992, 2018) y(year)
LEFT JOIN cells c ON c.class = k.class AND c.item = k.item AND c.year = y.year
GROUP BY k.class, k.item
