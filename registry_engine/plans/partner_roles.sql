SELECT s.qualificacao_socio, q.d AS descricao, count(*) AS partners
FROM socios s LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM qualificacoes GROUP BY 1) q ON s.qualificacao_socio = q.k
GROUP BY s.qualificacao_socio, q.d
