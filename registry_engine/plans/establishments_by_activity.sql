SELECT c.descricao, count(*) AS total
FROM estabelecimentos e JOIN cnaes c ON e.cnae_fiscal_principal = c.codigo
GROUP BY c.descricao
