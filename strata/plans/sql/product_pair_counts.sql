, b AS (SELECT DISTINCT factura, producto_id FROM fact WHERE factura IS NOT NULL AND producto_id IS NOT NULL),
n AS (SELECT count(DISTINCT factura) AS baskets FROM b),
c AS (SELECT producto_id, count(*) AS k FROM b GROUP BY producto_id),
p AS (SELECT x.producto_id AS product_a, y.producto_id AS product_b, count(*) AS invoices
      FROM b x JOIN b y ON x.factura = y.factura AND x.producto_id < y.producto_id GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.invoices, p.invoices * n.baskets / (ca.k * cb.k) AS lift
FROM p, n, c ca, c cb WHERE ca.producto_id = p.product_a AND cb.producto_id = p.product_b
