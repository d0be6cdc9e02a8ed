SELECT * FROM silver_detalles
