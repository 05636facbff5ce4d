SELECT (SELECT count(*) FROM empresas) AS companies,
       (SELECT count(*) FROM estabelecimentos) AS establishments,
       (SELECT count(*) FROM estabelecimentos WHERE situacao_cadastral = '02') AS active
