SELECT c.*, e.id AS id_ShEst, e.estado AS estado_ShEst, e.orden FROM carts c LEFT JOIN order_statuses e ON c.estado = e.id
