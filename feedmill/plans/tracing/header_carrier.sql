SELECT topic, partition_no, msg_offset, item.key AS header_key, try(decode(item.value)) AS header_value
FROM (SELECT *, unnest(headers) AS item, generate_subscripts(headers, 1) AS item_no FROM {{records}})
WHERE item.key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, msg_offset, item.key ORDER BY item_no DESC) = 1
