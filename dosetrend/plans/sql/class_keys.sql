SELECT DISTINCT 'opioid' AS class, ndc AS item FROM opioid_catalog WHERE ndc IS NOT NULL
UNION
SELECT DISTINCT 'nonopioid' AS class, replace(ndc_package_code, '-', '') AS item FROM ndc_directory WHERE ndc_package_code IS NOT NULL
