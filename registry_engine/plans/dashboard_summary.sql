SELECT 'companies' AS figure, CAST(NULL AS VARCHAR) AS uf, (SELECT count(*) FROM empresas) AS total
UNION ALL
SELECT 'establishments', NULL, (SELECT count(*) FROM estabelecimentos)
UNION ALL
SELECT 'active', NULL, (SELECT count(*) FROM estabelecimentos WHERE situacao_cadastral = '02')
UNION ALL
SELECT 'state', uf, count(*) FROM estabelecimentos WHERE uf IS NOT NULL AND uf <> '' GROUP BY uf
