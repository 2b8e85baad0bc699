WITH blank AS (
    SELECT string_agg(chr(code::INT), '') FROM range(1, 12289) codes(code)
    WHERE regexp_matches(chr(code::INT), '[\s\pZ\x0b\x1c-\x1f\x85]')
),
texts AS (
    SELECT variant_id, page_no, platform, trim(stock_text, (FROM blank)) AS said
    FROM raw_variants
    WHERE platform IN ('runway', 'zozotown') AND stock_text IS NOT NULL
)
SELECT platform, regexp_replace(said, '[0-9０-９]+', '#', 'g') AS wording,
       CASE WHEN said = if(platform = 'runway', 'SOLD OUT', '在庫なし') THEN 'sold_out'
            WHEN regexp_full_match(said, '残り[0-9０-９]+点') THEN 'counted'
            ELSE 'assumed_in_stock' END AS reading,
       count(*) AS variants, count(DISTINCT page_no) AS pages, min(variant_id) AS first_variant_id
FROM texts
GROUP BY ALL
