, l AS (SELECT *, row_number() OVER (PARTITION BY factura, detalle_id
                                    ORDER BY recibido DESC, subtotal DESC NULLS LAST) AS rn
              FROM typed_lines WHERE detalle_id IS NOT NULL AND producto IS NOT NULL AND factura IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY factura ORDER BY recibido DESC, periodo DESC NULLS LAST) AS rn
      FROM typed_purchases WHERE factura IS NOT NULL),
r AS (SELECT periodo, count(*) AS n, sum(coalesce(subtotal, 0)) AS s FROM fact GROUP BY periodo),
o AS (SELECT p.periodo, count(*) AS n, sum(coalesce(l.subtotal, 0)) AS s
      FROM p JOIN l ON p.factura = l.factura WHERE p.rn = 1 AND l.rn = 1 GROUP BY p.periodo)
SELECT r.periodo, r.n AS reported_lines, r.s AS reported_sales, coalesce(o.n, 0) AS net_lines, coalesce(o.s, 0) AS net_sales
FROM r LEFT JOIN o ON r.periodo IS NOT DISTINCT FROM o.periodo
