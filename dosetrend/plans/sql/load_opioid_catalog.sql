SELECT ndc AS item, any_value(drug) AS drug, any_value(strength_per_unit) AS strength_per_unit,
    any_value(mme_conversion_factor) AS mme_conversion_factor
FROM opioid_catalog GROUP BY ndc
