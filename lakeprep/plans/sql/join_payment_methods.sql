SELECT c.*, f.id AS id_ShFp, f.formapago FROM carts c LEFT JOIN payment_methods f ON c.id_fpago = f.id
