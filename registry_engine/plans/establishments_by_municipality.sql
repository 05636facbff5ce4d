SELECT e.municipio, m.d AS municipio_nome, count(*) AS total
FROM estabelecimentos e LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM municipios GROUP BY 1) m ON e.municipio = m.k
WHERE e.municipio IS NOT NULL GROUP BY e.municipio, m.d
