SELECT id, nombre, apellido, email, sexo, localidad, provincia, direccion, numero, cp, latitud, longitud,
       id_pais, id_localidad, no_email, export_hermes, created
FROM shop_clientes
