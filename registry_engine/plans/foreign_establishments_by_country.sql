SELECT e.pais, p.d AS descricao, count(*) AS total
FROM estabelecimentos e LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM paises GROUP BY 1) p ON e.pais = p.k
WHERE e.pais IS NOT NULL GROUP BY e.pais, p.d
