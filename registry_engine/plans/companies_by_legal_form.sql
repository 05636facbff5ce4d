SELECT c.natureza_juridica, n.d AS descricao, count(*) AS companies
FROM (SELECT DISTINCT * FROM empresas) c LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM naturezas GROUP BY 1) n ON c.natureza_juridica = n.k
GROUP BY c.natureza_juridica, n.d
