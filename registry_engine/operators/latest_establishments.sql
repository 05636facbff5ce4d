SELECT * EXCLUDE (rk) FROM (
  SELECT e.*, row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, cnpj_dv
    ORDER BY CASE WHEN regexp_full_match(trim(data_situacao_cadastral), '[0-9]{8}') THEN CAST(try_strptime(trim(data_situacao_cadastral), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(data_situacao_cadastral), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(data_situacao_cadastral), '%Y-%m-%d') AS DATE) END DESC NULLS LAST, situacao_cadastral DESC NULLS LAST,
    cnpj_basico DESC NULLS LAST, cnpj_ordem DESC NULLS LAST, cnpj_dv DESC NULLS LAST, identificador_matriz_filial DESC NULLS LAST, nome_fantasia DESC NULLS LAST, situacao_cadastral DESC NULLS LAST, data_situacao_cadastral DESC NULLS LAST, motivo_situacao_cadastral DESC NULLS LAST, nome_cidade_exterior DESC NULLS LAST, pais DESC NULLS LAST, data_inicio_atividade DESC NULLS LAST, cnae_fiscal_principal DESC NULLS LAST, cnae_fiscal_secundaria DESC NULLS LAST, tipo_logradouro DESC NULLS LAST, logradouro DESC NULLS LAST, numero DESC NULLS LAST, complemento DESC NULLS LAST, bairro DESC NULLS LAST, cep DESC NULLS LAST, uf DESC NULLS LAST, municipio DESC NULLS LAST, ddd_1 DESC NULLS LAST, telefone_1 DESC NULLS LAST, ddd_2 DESC NULLS LAST, telefone_2 DESC NULLS LAST, ddd_fax DESC NULLS LAST, fax DESC NULLS LAST, correio_eletronico DESC NULLS LAST, situacao_especial DESC NULLS LAST, data_situacao_especial DESC NULLS LAST) AS rk
  FROM estabelecimentos e)
WHERE rk = 1
