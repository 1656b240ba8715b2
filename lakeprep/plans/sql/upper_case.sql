SELECT id, upper(localidad) AS localidad FROM shop_clientes
