WITH items AS (
    FROM shop_items
    QUALIFY row_number() OVER (
        PARTITION BY platform_id, item_id ORDER BY name, brand, currency, url) = 1
),
latest AS (
    FROM sku_status QUALIFY row_number() OVER (PARTITION BY specs_id ORDER BY status_id DESC) = 1
),
skus AS (
    FROM latest JOIN sku_specs USING (specs_id) JOIN items USING (platform_id, item_id)
    WHERE run_id = (SELECT max(run_id) FROM sku_status) AND current_price > 0
)
SELECT gone.specs_id,
       row_number() OVER (
           PARTITION BY gone.specs_id
           ORDER BY abs(gone.current_price - other.current_price), other.specs_id)::INT AS choice,
       gone.current_price AS price, other.specs_id AS alternative_id,
       other.current_price AS alternative_price, gone.item_id = other.item_id AS same_item
FROM skus gone JOIN skus other USING (platform_id, brand, currency, size)
WHERE NOT gone.in_stock AND other.in_stock
  AND (gone.item_id <> other.item_id OR gone.color <> other.color)
QUALIFY choice <= 3
