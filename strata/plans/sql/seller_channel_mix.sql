, f AS (SELECT * FROM fact WHERE periodo IS NOT NULL),
m AS (SELECT periodo, count(DISTINCT factura) FILTER (tipo_compra = 'Presencial') AS p,
             count(DISTINCT factura) FILTER (tipo_compra = 'Online') AS o FROM f GROUP BY periodo),
s AS (SELECT periodo, vendedor, count(DISTINCT factura) FILTER (tipo_compra = 'Presencial') AS in_person,
             count(DISTINCT factura) FILTER (tipo_compra = 'Online') AS online FROM f GROUP BY periodo, vendedor)
SELECT s.periodo, vendedor, in_person, online, in_person / nullif(p, 0) AS in_person_share,
       online / nullif(o, 0) AS online_share, in_person / (in_person + online) AS in_person_mix
FROM s JOIN m ON s.periodo = m.periodo
