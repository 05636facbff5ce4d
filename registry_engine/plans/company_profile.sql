SELECT lpad(e.cnpj_basico, 8, '0') || lpad(e.cnpj_ordem, 4, '0') || lpad(e.cnpj_dv, 2, '0') AS cnpj_completo,
  m.razao_social, e.nome_fantasia, e.situacao_cadastral, e.uf,
  CASE WHEN regexp_full_match(trim(e.data_inicio_atividade), '[0-9]{8}') THEN CAST(try_strptime(trim(e.data_inicio_atividade), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(e.data_inicio_atividade), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(e.data_inicio_atividade), '%Y-%m-%d') AS DATE) END AS opened, CASE WHEN regexp_full_match(trim(m.capital_social), '[0-9]+([.,][0-9]+)?') THEN TRY_CAST(replace(trim(m.capital_social), ',', '.') AS DOUBLE) END AS capital,
  a.d AS activity, mu.d AS municipality, n.d AS legal_form, mo.d AS status_reason, p.d AS country
FROM estabelecimentos e JOIN empresas m ON e.cnpj_basico = m.cnpj_basico
LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM cnaes GROUP BY 1) a ON e.cnae_fiscal_principal = a.k
LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM municipios GROUP BY 1) mu ON e.municipio = mu.k
LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM naturezas GROUP BY 1) n ON m.natureza_juridica = n.k
LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM motivos GROUP BY 1) mo ON e.motivo_situacao_cadastral = mo.k
LEFT JOIN (SELECT trim(codigo) AS k, min(trim(descricao)) AS d FROM paises GROUP BY 1) p ON e.pais = p.k
