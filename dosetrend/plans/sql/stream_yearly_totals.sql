WITH repaired AS (
    SELECT *,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN units_reimbursed ELSE suppression_used END AS flag,
        CASE WHEN year IN ('1995', '1998', '1999', '2000', '2002', '2007', '2008', '2010') THEN suppression_used ELSE units_reimbursed END AS units_text
    FROM utilization
)
SELECT TRY_CAST(year AS INTEGER) AS year, sum(TRY_CAST(units_text AS DOUBLE)) AS units
FROM repaired
WHERE flag = 'false' AND TRY_CAST(units_text AS DOUBLE) IS NOT NULL
GROUP BY 1
