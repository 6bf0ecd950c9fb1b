WITH current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY utilization_type, state, ndc, year, quarter
            ORDER BY loaded_at DESC, source_file DESC) AS rn
        FROM utilization
    ) WHERE rn = 1
)
SELECT * FROM current_rows
