WITH acts AS (
  SELECT cnae_fiscal_principal AS a FROM estabelecimentos WHERE cnae_fiscal_principal IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 3),
cut AS (
  SELECT e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv,
    lpad(e.cnpj_basico, 8, '0') || lpad(e.cnpj_ordem, 4, '0') || lpad(e.cnpj_dv, 2, '0') AS cnpj_completo,
    m.razao_social, e.nome_fantasia, e.situacao_cadastral, e.data_inicio_atividade, e.cnae_fiscal_principal,
    e.uf, e.municipio AS municipio_codigo, e.bairro, e.logradouro, e.numero, e.cep,
    e.correio_eletronico AS email, e.ddd_1 || ' ' || e.telefone_1 AS telefone, m.capital_social, m.porte_empresa
  FROM estabelecimentos e JOIN empresas m ON e.cnpj_basico = m.cnpj_basico
  WHERE e.cnae_fiscal_principal IN (SELECT a FROM acts) AND e.situacao_cadastral = '02'
    AND m.porte_empresa IN ('01', '03') AND e.uf IN ('SP', 'RJ', 'MG')
  ORDER BY e.cnpj_basico, e.cnpj_ordem, e.cnpj_dv LIMIT 5000),
leads AS (
  SELECT c.*, substr(cnpj_completo, 1, 2) || '.' || substr(cnpj_completo, 3, 3) || '.' || substr(cnpj_completo, 6, 3)
      || '/' || substr(cnpj_completo, 9, 4) || '-' || substr(cnpj_completo, 13, 2) AS cnpj,
    trim(mu.descricao) AS municipio_nome
  FROM cut c LEFT JOIN municipios mu ON c.municipio_codigo = trim(mu.codigo))
SELECT cnpj_completo, cnpj, razao_social, nome_fantasia, situacao_cadastral, data_inicio_atividade, cnae_fiscal_principal, uf, municipio_codigo, bairro, logradouro, numero, cep, email, telefone, capital_social, porte_empresa, municipio_nome FROM leads
