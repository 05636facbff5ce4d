SELECT 'empresas' AS table_name, (SELECT count(*) FROM empresas) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas)) AS distinct_rows, (SELECT count(*) FROM empresas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM empresas)) AS surplus
UNION ALL
SELECT 'estabelecimentos' AS table_name, (SELECT count(*) FROM estabelecimentos) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM estabelecimentos)) AS distinct_rows, (SELECT count(*) FROM estabelecimentos) - (SELECT count(*) FROM (SELECT DISTINCT * FROM estabelecimentos)) AS surplus
UNION ALL
SELECT 'socios' AS table_name, (SELECT count(*) FROM socios) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM socios)) AS distinct_rows, (SELECT count(*) FROM socios) - (SELECT count(*) FROM (SELECT DISTINCT * FROM socios)) AS surplus
UNION ALL
SELECT 'simples' AS table_name, (SELECT count(*) FROM simples) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM simples)) AS distinct_rows, (SELECT count(*) FROM simples) - (SELECT count(*) FROM (SELECT DISTINCT * FROM simples)) AS surplus
