, m AS (SELECT periodo, round(sum(subtotal), 2) AS sales FROM fact WHERE periodo IS NOT NULL GROUP BY periodo)
SELECT a.periodo, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales IS NOT NULL AND b.sales <> 0 THEN (a.sales - b.sales) / b.sales END AS growth
FROM m a LEFT JOIN m b ON b.periodo = CAST(a.periodo - INTERVAL 1 MONTH AS DATE)
