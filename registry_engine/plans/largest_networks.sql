WITH per_root AS (
  SELECT cnpj_basico, count(*) AS establishments,
         count(*) FILTER (WHERE situacao_cadastral = '02') AS active
  FROM estabelecimentos GROUP BY cnpj_basico
  ORDER BY establishments DESC, cnpj_basico ASC LIMIT 100)
SELECT p.cnpj_basico, (SELECT min(razao_social) FROM empresas m WHERE m.cnpj_basico = p.cnpj_basico) AS razao_social,
       p.establishments, p.active
FROM per_root p
