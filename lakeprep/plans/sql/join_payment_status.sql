SELECT c.*, p.id AS id_ShEstp, p.estado AS estado_ShEstp, p.descripcion
FROM carts c LEFT JOIN payment_statuses p ON c.estado_pago = p.id
