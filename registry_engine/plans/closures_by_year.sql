SELECT ano, count(*) AS total FROM (
  SELECT CAST(year(CASE WHEN regexp_full_match(trim(data_situacao_cadastral), '[0-9]{8}') THEN CAST(try_strptime(trim(data_situacao_cadastral), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(data_situacao_cadastral), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(data_situacao_cadastral), '%Y-%m-%d') AS DATE) END) AS BIGINT) AS ano FROM estabelecimentos
  WHERE situacao_cadastral = '08')
WHERE ano IS NOT NULL GROUP BY ano
