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
op_facts AS (
    SELECT (CASE WHEN ndc <> '' AND ltrim(ndc, '0') = '' THEN '0' ELSE ltrim(ndc, '0') END) AS item, TRY_CAST(year AS INTEGER) AS year, units FROM facts
    WHERE (CASE WHEN ndc <> '' AND ltrim(ndc, '0') = '' THEN '0' ELSE ltrim(ndc, '0') END) IN (SELECT ndc FROM opioid_catalog)
),
nop_keyed AS (
    SELECT (CASE WHEN labeler_code <> '' AND ltrim(labeler_code, '0') = '' THEN '0' ELSE ltrim(labeler_code, '0') END) || (CASE WHEN product_code <> '' AND ltrim(product_code, '0') = '' THEN '0' ELSE ltrim(product_code, '0') END) || (CASE WHEN package_size <> '' AND ltrim(package_size, '0') = '' THEN '0' ELSE ltrim(package_size, '0') END) AS item,
        TRY_CAST(year AS INTEGER) AS year, units FROM facts
),
nop_facts AS (
    SELECT * FROM nop_keyed WHERE item IN (SELECT replace(ndc_package_code, '-', '') FROM ndc_directory)
),
op_cells AS (SELECT item, year, sum(units) AS units FROM op_facts GROUP BY ALL),
nop_cells AS (SELECT item, year, sum(units) AS units FROM nop_facts GROUP BY ALL),
op_nat AS (
    SELECT k.item, list(coalesce(c.units, 0.0) ORDER BY y.year) AS "values"
    FROM (SELECT DISTINCT item FROM op_cells) k CROSS JOIN range(1992, 2019) y(year)
    LEFT JOIN op_cells c ON c.item = k.item AND c.year = y.year GROUP BY k.item
),
nop_nat AS (
    SELECT k.item, list(coalesce(c.units, 0.0) ORDER BY y.year) AS "values"
    FROM (SELECT DISTINCT item FROM nop_cells) k CROSS JOIN range(1992, 2019) y(year)
    LEFT JOIN nop_cells c ON c.item = k.item AND c.year = y.year GROUP BY k.item
),
a_tot AS (
    SELECT item, "values", list_reduce("values", lambda a, b: a + b) AS total FROM op_nat
),
a_share AS (
    SELECT item, list_transform("values", lambda v: CASE WHEN total = 0 THEN NULL ELSE v / total * 100 END) AS v FROM a_tot
),
a_long AS (
    SELECT item, i, v[i] AS x,
        (list_min(v) = list_max(v)) OR len(list_filter(v, lambda e: e IS NULL OR isnan(e) OR isinf(e))) > 0 AS bad
    FROM a_share, range(1, 28) r(i)
),
b_tot AS (
    SELECT item, "values", list_reduce("values", lambda a, b: a + b) AS total FROM nop_nat
),
b_share AS (
    SELECT item, list_transform("values", lambda v: CASE WHEN total = 0 THEN NULL ELSE v / total * 100 END) AS v FROM b_tot
),
b_long AS (
    SELECT item, i, v[i] AS x,
        (list_min(v) = list_max(v)) OR len(list_filter(v, lambda e: e IS NULL OR isnan(e) OR isinf(e))) > 0 AS bad
    FROM b_share, range(1, 28) r(i)
),
pairs AS (
    SELECT l.item AS left_item, r.item AS right_item,
        covar_pop(l.x, r.x) / nullif(sqrt(var_pop(l.x) * var_pop(r.x)), 0) AS raw_corr,
        bool_or(l.bad OR r.bad) AS bad
    FROM a_long l JOIN b_long r ON l.i = r.i
    GROUP BY left_item, right_item
)
SELECT left_item, right_item, CASE WHEN bad THEN NULL ELSE greatest(-1.0, least(1.0, raw_corr)) END AS corr
FROM pairs
WHERE NOT bad AND greatest(-1.0, least(1.0, raw_corr)) < -0.89
