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
listed AS (
    SELECT ndc AS item, any_value(strength_per_unit) AS strength, any_value(mme_conversion_factor) AS factor FROM opioid_catalog GROUP BY ndc
),
population AS (
    SELECT state AS area, CAST(replace(name, 'pop_', '') AS INTEGER) AS year, population
    FROM (UNPIVOT state_population ON COLUMNS('pop_.*') INTO NAME name VALUE population)
),
supply AS (
    SELECT area, year, sum(units) AS units, sum(units * strength * factor) AS mme,
        coalesce(sum(units) FILTER (strength IS NULL), 0.0) AS units_without_strength
    FROM keyed JOIN listed USING (item) WHERE year BETWEEN 1992 AND 2018 GROUP BY area, year
)
SELECT area, year, units, mme, units_without_strength, population,
    CASE WHEN population <> 0 THEN mme / population END AS mme_per_resident
FROM supply LEFT JOIN population USING (area, year)
