WITH ids AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, cnpj_dv FROM estabelecimentos),
d AS (SELECT *, CASE WHEN regexp_full_match(cnpj_basico, '[0-9]{8}') AND regexp_full_match(cnpj_ordem, '[0-9]{4}')
                     THEN cnpj_basico || cnpj_ordem END AS x FROM ids),
s1 AS (SELECT *, (CAST(substr(x,1,1) AS INT)*5 + CAST(substr(x,2,1) AS INT)*4 + CAST(substr(x,3,1) AS INT)*3
   + CAST(substr(x,4,1) AS INT)*2 + CAST(substr(x,5,1) AS INT)*9 + CAST(substr(x,6,1) AS INT)*8
   + CAST(substr(x,7,1) AS INT)*7 + CAST(substr(x,8,1) AS INT)*6 + CAST(substr(x,9,1) AS INT)*5
   + CAST(substr(x,10,1) AS INT)*4 + CAST(substr(x,11,1) AS INT)*3 + CAST(substr(x,12,1) AS INT)*2) % 11 AS r1 FROM d),
f1 AS (SELECT *, CASE WHEN r1 < 2 THEN 0 ELSE 11 - r1 END AS d1 FROM s1),
s2 AS (SELECT *, (CAST(substr(x,1,1) AS INT)*6 + CAST(substr(x,2,1) AS INT)*5 + CAST(substr(x,3,1) AS INT)*4
   + CAST(substr(x,4,1) AS INT)*3 + CAST(substr(x,5,1) AS INT)*2 + CAST(substr(x,6,1) AS INT)*9
   + CAST(substr(x,7,1) AS INT)*8 + CAST(substr(x,8,1) AS INT)*7 + CAST(substr(x,9,1) AS INT)*6
   + CAST(substr(x,10,1) AS INT)*5 + CAST(substr(x,11,1) AS INT)*4 + CAST(substr(x,12,1) AS INT)*3
   + d1*2) % 11 AS r2 FROM f1),
e AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv,
        CAST(d1 AS VARCHAR) || CAST(CASE WHEN r2 < 2 THEN 0 ELSE 11 - r2 END AS VARCHAR) AS expected FROM s2)
SELECT * FROM e WHERE expected IS NULL OR cnpj_dv <> expected
