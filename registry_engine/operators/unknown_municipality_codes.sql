SELECT municipio AS code, count(*) AS establishments FROM estabelecimentos e
WHERE municipio IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM municipios m WHERE trim(m.codigo) = e.municipio)
GROUP BY 1
