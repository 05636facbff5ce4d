SELECT porte_empresa, count(*) AS companies, count(cap) AS with_capital,
  CASE WHEN count(cap) > 0 THEN CAST(sum(dec) AS DOUBLE) END AS total_capital,
  CASE WHEN count(cap) > 0 THEN CAST(sum(dec) AS DOUBLE) / count(cap) END AS mean_capital
FROM (SELECT porte_empresa,
        CASE WHEN regexp_full_match(trim(capital_social), '[0-9]+([.,][0-9]+)?') THEN TRY_CAST(replace(trim(capital_social), ',', '.') AS DOUBLE) END AS cap,
        CASE WHEN regexp_full_match(trim(capital_social), '[0-9]+([.,][0-9]+)?') THEN TRY_CAST(replace(trim(capital_social), ',', '.') AS DECIMAL(38,10)) END AS dec
      FROM (SELECT DISTINCT * FROM empresas))
GROUP BY porte_empresa
