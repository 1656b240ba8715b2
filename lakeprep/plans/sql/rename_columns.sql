SELECT id, nombre, apellido, email, sexo, localidad AS provincia FROM shop_clientes
