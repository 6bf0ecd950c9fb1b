SELECT (CASE WHEN labeler_code <> '' AND ltrim(labeler_code, '0') = '' THEN '0' ELSE ltrim(labeler_code, '0') END) || (CASE WHEN product_code <> '' AND ltrim(product_code, '0') = '' THEN '0' ELSE ltrim(product_code, '0') END) || (CASE WHEN package_size <> '' AND ltrim(package_size, '0') = '' THEN '0' ELSE ltrim(package_size, '0') END) AS item,
    count(DISTINCT ndc) AS n_codes, count(*) AS n_rows
FROM utilization GROUP BY 1 HAVING count(DISTINCT ndc) >= 2
