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
    SELECT (CASE WHEN length(labeler_code) >= 5 THEN labeler_code ELSE lpad(labeler_code, 5, '0') END) || (CASE WHEN length(product_code) >= 4 THEN product_code ELSE lpad(product_code, 4, '0') END) || (CASE WHEN length(package_size) >= 2 THEN package_size ELSE lpad(package_size, 2, '0') END) AS item,
        state AS area, TRY_CAST(year AS INTEGER) AS year, units
    FROM facts
),
dir_parts AS (
    SELECT string_split(ndc_package_code, '-') AS p FROM ndc_directory
),
dir_keys AS (
    SELECT (CASE WHEN length(p[1]) >= 5 THEN p[1] ELSE lpad(p[1], 5, '0') END) || (CASE WHEN length(p[2]) >= 4 THEN p[2] ELSE lpad(p[2], 4, '0') END) || (CASE WHEN length(p[3]) >= 2 THEN p[3] ELSE lpad(p[3], 2, '0') END) AS item FROM dir_parts WHERE len(p) = 3
),
class_facts AS (
    SELECT * FROM keyed WHERE item IN (SELECT item FROM dir_keys)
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
