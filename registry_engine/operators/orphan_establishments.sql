SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS rows FROM estabelecimentos e
WHERE NOT EXISTS (SELECT 1 FROM empresas m WHERE m.cnpj_basico = e.cnpj_basico)
GROUP BY 1, 2, 3
