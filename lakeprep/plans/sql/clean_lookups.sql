SELECT 'campanias_gp' AS lookup, id, campania AS label FROM campaigns
UNION ALL SELECT 'shop_formapago', id, formapago FROM payment_methods
UNION ALL SELECT 'shop_carrito_estados', id, estado FROM order_statuses
UNION ALL SELECT 'shop_carrito_estados_pago', id, estado FROM payment_statuses
