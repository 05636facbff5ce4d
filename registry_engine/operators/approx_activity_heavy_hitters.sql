SELECT code, share FROM (
  SELECT cnae_fiscal_principal AS code, count(*) / sum(count(*)) OVER () AS share
  FROM estabelecimentos GROUP BY 1)
WHERE code IS NOT NULL AND share >= 0.01
