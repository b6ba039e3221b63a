SELECT * EXCLUDE (status_size, priority_size),
       {{avro_long_hex(o_orderkey)}}
       || if(o_custkey IS NULL, '00', '02' || {{avro_long_hex(o_custkey)}})
       || coalesce('02' || {{avro_long_hex(status_size)}} || hex(o_orderstatus), '00')
       || if(o_totalprice IS NULL, '00', '02' || {{avro_double_hex(o_totalprice)}})
       || if(o_orderdate IS NULL, '00', '02' || {{avro_long_hex(o_orderdate)}})
       || coalesce('02' || {{avro_long_hex(priority_size)}} || hex(o_orderpriority), '00') AS value_hex
FROM (
    SELECT * REPLACE (epoch_us(date_trunc('millisecond', o_orderdate)) // 1000 AS o_orderdate),
           strlen(o_orderstatus) AS status_size, strlen(o_orderpriority) AS priority_size
    FROM orders WHERE o_orderkey IS NOT NULL
)
