WITH days AS (
    SELECT DISTINCT id_entrada, unnest([fecha_inicio, fecha_fin]) AS day FROM catalogos WHERE lista = 'tiempos_entrega'
)
SELECT id_pedido, (count(day) OVER (PARTITION BY id_pedido ORDER BY day) - 1)::INT AS pos, fecha_pedido,
       day::VARCHAR AS tiempo_llegada, (count(day) OVER (PARTITION BY id_pedido))::INT AS n_dates
FROM pedidos LEFT JOIN days ON id_entrada = id_tiempo_llegada AND day IS NOT NULL
