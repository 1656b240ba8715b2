SELECT id, upper(trim(provincia, ' ')) AS provincia, upper(trim(courier, ' ')) AS courier FROM shop_carrito
