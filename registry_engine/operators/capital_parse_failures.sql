SELECT capital_social AS value, count(*) AS companies FROM empresas
WHERE capital_social IS NOT NULL AND (CASE WHEN regexp_full_match(trim(capital_social), '[0-9]+([.,][0-9]+)?') THEN TRY_CAST(replace(trim(capital_social), ',', '.') AS DOUBLE) END) IS NULL GROUP BY 1
