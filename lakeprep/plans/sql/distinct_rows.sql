SELECT DISTINCT * FROM shop_clientes
