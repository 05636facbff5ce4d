SELECT cnpj_basico, count(*) AS partners,
  count(*) FILTER (WHERE identificador_socio = '1') AS legal_entities,
  count(*) FILTER (WHERE identificador_socio = '2') AS persons,
  count(*) FILTER (WHERE identificador_socio = '3') AS foreigners
FROM socios GROUP BY cnpj_basico
