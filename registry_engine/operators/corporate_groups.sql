WITH RECURSIVE nodes AS (SELECT DISTINCT cnpj_basico AS n FROM empresas),
links AS (
  SELECT DISTINCT cnpj_basico AS a, substr(cnpj_cpf_socio, 1, 8) AS b FROM socios
  WHERE identificador_socio = '1' AND regexp_full_match(cnpj_cpf_socio, '[0-9]{14}')
    AND cnpj_basico <> substr(cnpj_cpf_socio, 1, 8)
    AND cnpj_basico IN (SELECT n FROM nodes) AND substr(cnpj_cpf_socio, 1, 8) IN (SELECT n FROM nodes)),
und AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(n, r) AS (
  SELECT a, a FROM und
  UNION
  SELECT reach.n, und.b FROM reach JOIN und ON reach.r = und.a)
SELECT n AS cnpj_basico, min(r) AS group_id, count(DISTINCT r) AS group_size FROM reach GROUP BY n
