SELECT platform, item_id, color, size, obs_id,
       if(isnan(original_price), NULL, original_price) AS original_price,
       current_price, inventory, in_stock, as_of, min(as_of) OVER sku AS first_seen,
       min(current_price) OVER sku AS low_price, max(current_price) OVER sku AS high_price
FROM sku_observations
WINDOW sku AS (PARTITION BY platform, item_id, color, size)
QUALIFY row_number() OVER (sku ORDER BY as_of DESC, obs_id DESC) = 1
