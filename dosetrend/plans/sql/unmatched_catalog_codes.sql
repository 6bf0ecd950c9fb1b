WITH codes AS (
    SELECT DISTINCT ndc_package_code, replace(ndc_package_code, '-', '') AS item, string_split(ndc_package_code, '-') AS p
    FROM ndc_directory
), plain AS (
    SELECT DISTINCT (CASE WHEN labeler_code <> '' AND ltrim(labeler_code, '0') = '' THEN '0' ELSE ltrim(labeler_code, '0') END) || (CASE WHEN product_code <> '' AND ltrim(product_code, '0') = '' THEN '0' ELSE ltrim(product_code, '0') END) || (CASE WHEN package_size <> '' AND ltrim(package_size, '0') = '' THEN '0' ELSE ltrim(package_size, '0') END) AS k FROM utilization
), canon AS (
    SELECT DISTINCT (CASE WHEN length(labeler_code) >= 5 THEN labeler_code ELSE lpad(labeler_code, 5, '0') END) || (CASE WHEN length(product_code) >= 4 THEN product_code ELSE lpad(product_code, 4, '0') END) || (CASE WHEN length(package_size) >= 2 THEN package_size ELSE lpad(package_size, 2, '0') END) AS k FROM utilization
)
SELECT ndc_package_code, item,
    coalesce(len(p) = 3 AND ((CASE WHEN length(p[1]) >= 5 THEN p[1] ELSE lpad(p[1], 5, '0') END) || (CASE WHEN length(p[2]) >= 4 THEN p[2] ELSE lpad(p[2], 4, '0') END) || (CASE WHEN length(p[3]) >= 2 THEN p[3] ELSE lpad(p[3], 2, '0') END)) IN (SELECT k FROM canon), false) AS canonical_match
FROM codes
WHERE item NOT IN (SELECT k FROM plain)
