, m AS (SELECT periodo, round(sum(subtotal), 2) AS sales FROM fact WHERE periodo IS NOT NULL GROUP BY periodo)
SELECT periodo, sales,
       sum(sales) OVER (PARTITION BY year(periodo) ORDER BY periodo ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_sales
FROM m
