SELECT c.id, coalesce(c.email, k.email) AS email, coalesce(c.provincia, k.provincia) AS provincia
FROM carts c LEFT JOIN customers k ON c.id_cliente = k.id
