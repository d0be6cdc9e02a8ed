SELECT * FROM silver_productos
