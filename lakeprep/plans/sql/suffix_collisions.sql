SELECT id AS id_ShCli, nombre, apellido, email AS email_ShCli, sexo, localidad AS localidad_ShCli,
       provincia AS provincia_ShCli, direccion AS direccion_ShCli, numero, cp AS cp_ShCli, entrecalles,
       telefono_laboral, latitud, longitud, id_pais, id_localidad, id_fidelidad, no_email, export_hermes, created
FROM shop_clientes
