WITH colors AS (
    SELECT *, unnest(colors) AS color_group, generate_subscripts(colors, 1) - 1 AS color_pos
    FROM page_extracts
),
sizes AS (
    SELECT *, color_group.color AS color, unnest(color_group.sizes) AS entry,
           generate_subscripts(color_group.sizes, 1) - 1 AS size_pos
    FROM colors
),
pieces AS (
    SELECT *, string_split(entry.stock_text, chr(160) || '/' || chr(160)) AS piece FROM sizes
)
SELECT extract_id, color_pos::INT AS color_pos, size_pos::INT AS size_pos,
       platform, target, name, brand, as_of, color,
       CASE WHEN platform <> 'zozotown' THEN entry.size WHEN len(piece) > 1 THEN piece[1] END
           AS size,
       if(platform = 'zozotown', piece[2], entry.stock_text) AS stock_text,
       color IS NOT NULL AND size IS NOT NULL AND stock_text IS NOT NULL AS complete
FROM pieces
