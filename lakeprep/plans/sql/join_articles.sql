SELECT c.*, a.id AS id_ShArt, a.articulo, a.precio, a.stock, a.activo
FROM carts c LEFT JOIN articles a ON c.id_articulo_ppal = a.id
