SELECT data_inicio_atividade AS value, count(*) AS rows FROM estabelecimentos
WHERE data_inicio_atividade IS NOT NULL AND (CASE WHEN regexp_full_match(trim(data_inicio_atividade), '[0-9]{8}') THEN CAST(try_strptime(trim(data_inicio_atividade), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(data_inicio_atividade), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(data_inicio_atividade), '%Y-%m-%d') AS DATE) END) IS NULL GROUP BY 1
