SELECT * FROM silver_compras
