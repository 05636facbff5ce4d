SELECT e.cnpj_basico, m.razao_social, e.nome_fantasia, e.situacao_cadastral, e.data_inicio_atividade, e.cnae_fiscal_principal, e.uf, e.municipio, e.bairro, e.logradouro, e.numero, e.cep, e.ddd_1, e.telefone_1, e.correio_eletronico, m.capital_social, m.porte_empresa
FROM estabelecimentos e JOIN empresas m ON e.cnpj_basico = m.cnpj_basico
WHERE lower(m.razao_social) LIKE '%ltda%' AND e.uf IN ('SP', 'MG') AND e.situacao_cadastral = '02'
  AND CASE WHEN regexp_full_match(trim(m.capital_social), '[0-9]+([.,][0-9]+)?') THEN TRY_CAST(replace(trim(m.capital_social), ',', '.') AS DOUBLE) END >= 5000
ORDER BY e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv LIMIT 1000
