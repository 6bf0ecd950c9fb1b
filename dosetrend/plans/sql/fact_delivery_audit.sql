WITH repaired AS (
    SELECT *,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN units_reimbursed ELSE suppression_used END AS flag,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN suppression_used ELSE units_reimbursed END AS units_text
    FROM utilization
)
, checked AS (
    SELECT *,
        CASE
            WHEN flag IS NULL OR lower(trim(flag)) NOT IN ('true', 'false') THEN 'bad_flag'
            WHEN NOT regexp_full_match(year, '[0-9]{4}') THEN 'bad_year'
            WHEN quarter NOT IN ('1', '2', '3', '4') THEN 'bad_quarter'
            WHEN lower(trim(flag)) = 'false' AND (CASE WHEN NOT isnan(TRY_CAST(units_text AS DOUBLE)) AND NOT isinf(TRY_CAST(units_text AS DOUBLE)) AND regexp_matches(units_text, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN TRY_CAST(units_text AS DOUBLE) END) IS NULL THEN 'bad_units'
        END AS reason
    FROM repaired
)
, dated AS (
    SELECT *, row(loaded_at, source_file) < max(row(loaded_at, source_file)) OVER (PARTITION BY utilization_type, state, ndc, year, quarter) AS old
    FROM checked
)
SELECT source_file,
    count(*) AS n_rows,
    count(*) FILTER (reason IS NULL) AS kept,
    count(*) FILTER (reason = 'bad_flag') AS bad_flag,
    count(*) FILTER (reason = 'bad_year') AS bad_year,
    count(*) FILTER (reason = 'bad_quarter') AS bad_quarter,
    count(*) FILTER (reason = 'bad_units') AS bad_units,
    count(*) FILTER (reason IS NULL AND old) AS superseded
FROM dated GROUP BY source_file
