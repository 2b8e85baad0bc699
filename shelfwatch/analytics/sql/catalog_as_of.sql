WITH instants AS (
    SELECT unnest(generate_series(date_trunc('month', min(as_of))::TIMESTAMP, max(as_of),
                                  INTERVAL 1 MONTH)) AS valid_at
    FROM sku_status
)
SELECT valid_at, specs_id, status_id, original_price, current_price, inventory, in_stock, as_of,
       as_of < valid_at - INTERVAL 72 HOURS AS is_stale
FROM instants JOIN sku_status ON as_of <= valid_at
QUALIFY row_number() OVER (PARTITION BY valid_at, specs_id ORDER BY as_of DESC, status_id DESC) = 1
