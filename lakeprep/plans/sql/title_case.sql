SELECT id,
       array_to_string(list_transform(string_split(lower(nombre), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS nombre,
       array_to_string(list_transform(string_split(lower(apellido), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS apellido
FROM shop_clientes
