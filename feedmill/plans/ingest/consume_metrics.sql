SELECT metric, window_start, window_end, group_key, count(item) AS n FROM {{counted_items}} GROUP BY ALL
