SELECT m.porte_empresa, count(*) AS total
FROM estabelecimentos e JOIN empresas m ON e.cnpj_basico = m.cnpj_basico
WHERE e.situacao_cadastral = '02' GROUP BY m.porte_empresa
