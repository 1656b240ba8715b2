SELECT c.*, g.id AS id_ShCam, g.campania FROM carts c LEFT JOIN campaigns g ON c.id_campania = g.id
