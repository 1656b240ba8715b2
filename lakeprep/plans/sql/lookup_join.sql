SELECT c.*, e.id AS id_ShEst, e.estado AS estado_ShEst, e.orden
FROM shop_carrito c LEFT JOIN shop_carrito_estados e ON c.estado = e.id
