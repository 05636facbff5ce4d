WITH per_row AS (SELECT *, count(*) AS n FROM estabelecimentos GROUP BY ALL)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM per_row GROUP BY cnpj_basico, cnpj_ordem, cnpj_dv HAVING count(*) >= 2
