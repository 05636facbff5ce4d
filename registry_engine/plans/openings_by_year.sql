SELECT ano, count(*) AS total FROM (
  SELECT CAST(year(CASE WHEN regexp_full_match(trim(data_inicio_atividade), '[0-9]{8}') THEN CAST(try_strptime(trim(data_inicio_atividade), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(data_inicio_atividade), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(data_inicio_atividade), '%Y-%m-%d') AS DATE) END) AS BIGINT) AS ano FROM estabelecimentos)
WHERE ano >= 2000 GROUP BY ano ORDER BY ano
