SELECT cnpj_basico, min(razao_social) AS razao_social FROM empresas m
WHERE NOT EXISTS (SELECT 1 FROM estabelecimentos e WHERE e.cnpj_basico = m.cnpj_basico)
GROUP BY cnpj_basico
