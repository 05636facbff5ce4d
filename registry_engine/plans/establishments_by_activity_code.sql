SELECT e.cnae_fiscal_principal AS code, min(c.descricao) AS descricao, count(*) AS total
FROM estabelecimentos e LEFT JOIN cnaes c ON e.cnae_fiscal_principal = c.codigo
WHERE e.cnae_fiscal_principal IS NOT NULL GROUP BY e.cnae_fiscal_principal
