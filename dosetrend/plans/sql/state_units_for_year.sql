WITH repaired AS (
    SELECT *,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN units_reimbursed ELSE suppression_used END AS flag,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN suppression_used ELSE units_reimbursed END AS units_text
    FROM utilization
)
, kept AS (
    SELECT state, (CASE WHEN NOT isnan(TRY_CAST(units_text AS DOUBLE)) AND NOT isinf(TRY_CAST(units_text AS DOUBLE)) AND regexp_matches(units_text, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(units_text AS DOUBLE) END) AS u FROM repaired
    WHERE year = '2015' AND lower(flag) = 'false' AND state <> 'XX'
), totals AS (
    SELECT state, coalesce(sum(u), 0.0) AS units FROM kept GROUP BY state
)
SELECT state, units, CAST(row_number() OVER (ORDER BY units, state) AS INTEGER) AS rank FROM totals
