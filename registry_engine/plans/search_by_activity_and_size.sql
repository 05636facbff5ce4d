WITH acts AS (
  SELECT cnae_fiscal_principal AS a FROM estabelecimentos WHERE cnae_fiscal_principal IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 3)
SELECT e.cnpj_basico, m.razao_social, e.nome_fantasia, e.situacao_cadastral, e.data_inicio_atividade, e.cnae_fiscal_principal, e.uf, e.municipio, e.bairro, e.logradouro, e.numero, e.cep, e.ddd_1, e.telefone_1, e.correio_eletronico, m.capital_social, m.porte_empresa
FROM estabelecimentos e JOIN empresas m ON e.cnpj_basico = m.cnpj_basico
WHERE e.cnae_fiscal_principal IN (SELECT a FROM acts) AND m.porte_empresa = '03' AND e.situacao_cadastral = '02'
ORDER BY e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv LIMIT 1000
