SELECT cat_id, cat_nombre_oficial, cat_siglas, cat_ciudad, cat_activa
FROM universities WHERE cat_activa
