WITH pieces AS (
  SELECT DISTINCT r, trim(p) AS code FROM (
    SELECT row_number() OVER () AS r, unnest(string_split(cnae_fiscal_secundaria, ',')) AS p
    FROM estabelecimentos WHERE cnae_fiscal_secundaria IS NOT NULL)
  WHERE trim(p) <> '')
SELECT x.code, min(c.descricao) AS descricao, count(DISTINCT x.r) AS establishments
FROM pieces x LEFT JOIN cnaes c ON x.code = c.codigo GROUP BY x.code
