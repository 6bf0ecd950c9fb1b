WITH repaired AS (
    SELECT *,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN units_reimbursed ELSE suppression_used END AS flag,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN suppression_used ELSE units_reimbursed END AS units_text
    FROM utilization
)
, kept AS (
    SELECT state, year, (CASE WHEN NOT isnan(TRY_CAST(units_text AS DOUBLE)) AND NOT isinf(TRY_CAST(units_text AS DOUBLE)) AND regexp_matches(units_text, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(units_text AS DOUBLE) END) AS u FROM repaired
    WHERE year IN ('2000', '2015') AND lower(flag) = 'false' AND state <> 'XX'
), per_state AS (
    SELECT state,
        CASE WHEN count(*) FILTER (WHERE year = '2000') > 0 THEN coalesce(sum(u) FILTER (WHERE year = '2000'), 0.0) END AS units_2000,
        CASE WHEN count(*) FILTER (WHERE year = '2015') > 0 THEN coalesce(sum(u) FILTER (WHERE year = '2015'), 0.0) END AS units_2015
    FROM kept GROUP BY state
)
SELECT p.state, units_2000, units_2015, s.pop_2000 AS population_2000, s.pop_2015 AS population_2015,
    (units_2015 - units_2000) / nullif(CAST(s.pop_2015 - s.pop_2000 AS DOUBLE), 0) AS ratio
FROM per_state p LEFT JOIN state_population s ON s.state = p.state
