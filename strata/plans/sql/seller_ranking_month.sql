, g AS (SELECT periodo, vendedor, count(DISTINCT factura) AS invoices, round(sum(subtotal), 2) AS sales
        FROM fact WHERE periodo IS NOT NULL GROUP BY periodo, vendedor)
SELECT periodo, vendedor, invoices, sales,
       CAST(rank() OVER (PARTITION BY periodo ORDER BY sales DESC NULLS LAST) AS INTEGER) AS rank
FROM g
