SELECT cnae_fiscal_principal AS code, count(*) AS establishments FROM estabelecimentos e
WHERE cnae_fiscal_principal IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cnaes c WHERE c.codigo = e.cnae_fiscal_principal)
GROUP BY 1
