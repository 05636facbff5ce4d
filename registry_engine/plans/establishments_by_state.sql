SELECT uf, count(*) AS total FROM estabelecimentos
WHERE uf IS NOT NULL AND uf <> '' GROUP BY uf
