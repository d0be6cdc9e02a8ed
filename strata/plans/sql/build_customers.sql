SELECT * FROM silver_clientes
