WITH opioid AS (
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
    )
    SELECT area, "values" FROM op_area
),
others AS (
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
    st_keys AS (SELECT DISTINCT item, area FROM sums),
    state_series AS (
        SELECT k.item, k.area, list(coalesce(s.units, 0.0) ORDER BY y.year) AS "values"
        FROM st_keys k CROSS JOIN range(1992, 2019) y(year)
        LEFT JOIN sums s ON s.item = k.item AND s.area = k.area AND s.year = y.year
        GROUP BY k.item, k.area
    )
    SELECT item, area, "values" FROM state_series
),
cells AS (
    SELECT area, unnest("values") AS opioid_units, 0.0 AS nonopioid_units, unnest(range(1992, 2019)) AS year FROM opioid
    UNION ALL
    SELECT area, 0.0, unnest("values"), unnest(range(1992, 2019)) FROM others
),
sums AS (
    SELECT area, CAST(year AS INTEGER) AS year, sum(opioid_units) AS opioid_units, sum(nonopioid_units) AS nonopioid_units FROM cells GROUP BY ALL
)
SELECT *, CASE WHEN opioid_units + nonopioid_units <> 0 THEN opioid_units / (opioid_units + nonopioid_units) * 100 END AS opioid_share FROM sums
