SELECT e.situacao_cadastral, e.motivo_situacao_cadastral, m.d AS descricao, count(*) AS total
FROM estabelecimentos e LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM motivos GROUP BY 1) m ON e.motivo_situacao_cadastral = m.k
GROUP BY e.situacao_cadastral, e.motivo_situacao_cadastral, m.d
