"""Product page builders for each shop's layout. All markup is synthetic test data."""

SEPARATOR = "\N{NO-BREAK SPACE}/\N{NO-BREAK SPACE}"


def runway_page(
    colors, price="1,000", original_price=None, name="Test Item", brand="Test Brand"
):
    """Build a Runway product page. `colors` is a list of (color, [(size, stock text), ...])."""
    price_html = f'<p class="proper">{price}円(税込)</p>'
    if original_price is not None:
        price_html = f'<del>{original_price}円(税込)</del><span class="sale_price">{price}円(税込)</span>'
    variants_html = "".join(
        f"<li><div><dl><dt><img src=chip.png></dt><dd>{color}</dd></dl></div>"
        '<div class="choose_item"><ul class="shopping_area_ul_02">'
        + "".join(
            f"<li><dt>{s}</dt><dd>{t}</dd><ul><li>note</li></ul></li>" for s, t in sizes
        )
        + "</ul></div></li>"
        for color, sizes in colors
    )
    return (
        f'<html><body><h1 class="item_detail_productname">{name}</h1>\r\n'
        f'<p class="item_detail_brandname">{brand}</p>{price_html}'
        f'<ul class="shopping_area_ul_01">{variants_html}</ul></body></html>'
    )


def zozotown_page(
    colors,
    price="1,000",
    original_price=None,
    name="Test Item",
    brand="Test Brand",
    item_id="12345",
):
    price_html = f'<div class="p-goods-information__price">&yen;{price}税込</div>'
    if original_price is not None:
        price_html = (
            f'<span class="u-text-style-strike">¥{original_price}</span>'
            f'<div class="p-goods-information__price--discount">¥{price}税込</div>'
        )
    format_cell = '<dd class="p-goods-information-spec-horizontal-list__description">{}</dd>'.format
    variants_html = "".join(
        '<dl class="p-goods-information-action"><span class="p-goods-add-cart__color">色</span>'
        f'<span class="txt p-goods-add-cart__color">{color}</span>'
        + "".join(
            f'<li><p class="p-goods-add-cart-stock">{size}{SEPARATOR}{text}</p></li>'
            for size, text in sizes
        )
        + "</dl>"
        for color, sizes in colors
    )
    return (
        f'<html><body><div class="p-goods-information-brand-link__label">{brand}</div>'
        f'<h1 class="p-goods-information__heading">{name}</h1>{price_html}'
        f"{format_cell('X1（店頭）')}{format_cell(f'{item_id}（ZOZO）照会（ZOZO）')}{variants_html}</body></html>"
    )


def minishop_page(rows, name="Test Item", brand="Test Brand", item_id="ms-1"):
    """Build a minishop product page. `rows` holds the table cells for each variant."""
    variants_html = "".join(
        '<tr class="sku">' + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>"
        for row in rows
    )
    return (
        f'<span class="code">{item_id}</span><h2 class="title">{name}</h2>'
        f'<span class="maker">{brand}</span><table><tr><th>色</th></tr>{variants_html}</table>'
    )
