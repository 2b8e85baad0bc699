WITH blank AS (
    SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) codes(code)
    WHERE regexp_matches(chr(code::INT), '[\s\pZ\x0b\x1c-\x1f\x85]')
),
chosen AS (
    SELECT *, coalesce(regular_text, struck_text) AS high, coalesce(regular_text, sale_text) AS low
    FROM page_extracts
),
cleaned AS (
    SELECT extract_id, platform, regular_text,
           trim(high.replace(',', '').replace('円(税込)', ''), (FROM blank)) AS high,
           trim(low.replace(',', '').replace('円(税込)', ''), (FROM blank)) AS low
    FROM chosen WHERE platform = 'runway'
    UNION ALL
    SELECT extract_id, platform, regular_text,
           trim(high.replace('¥', '').replace(if(regular_text IS NULL, ',', '税込'), '')
                    .replace(',', ''), (FROM blank)),
           trim(low.replace('¥', '').replace('税込', '').replace(',', ''), (FROM blank))
    FROM chosen WHERE platform = 'zozotown'
),
numbers AS (
    SELECT DISTINCT written, try_cast(written AS DOUBLE) AS number
    FROM (SELECT unnest([high, low]) FROM cleaned) texts(written)
    WHERE regexp_full_match(written, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(try_cast(written AS DOUBLE))
)
SELECT extract_id, platform, if(regular_text IS NULL, 'sale', 'regular') AS basis,
       a.number AS original_price, b.number AS current_price,
       a.number IS NOT NULL AND b.number IS NOT NULL AS readable
FROM cleaned
LEFT JOIN numbers a ON a.written = high
LEFT JOIN numbers b ON b.written = low
