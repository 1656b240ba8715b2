SELECT id,
       CASE WHEN strpos(email, '@') = 0 THEN NULL
            ELSE split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) END AS email
FROM shop_clientes
