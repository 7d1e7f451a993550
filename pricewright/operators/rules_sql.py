"""DuckDB SQL fragments for the pricing rules, shared by the other ``*_sql`` modules.

This is a reference implementation for validating the Spark jobs, so it uses the naive approach they
avoid: it joins every line to every matching list row, ranks whole groups and applies runs sequentially.
"""

ORDER = "division_id, order_type, order_number"
LINE_KEY_SQL = f"{ORDER}, line_number"
PRICE_KEY_SQL = "price_list_id, product_id"

IS_PENDING = "qty_invoiced < qty_ordered AND qty_delivered < qty_ordered"
IN_SCOPE = "division_id IN ('01', '02') AND order_type = 'NP'"
STANDARD_SCOPE = f"{IN_SCOPE} AND issue_date > DATE '2025-01-01'"

AMOUNT_COLUMNS_SQL = """unit_tax_amount, unit_price_incl_tax, gross_subtotal_excl_tax, gross_subtotal_incl_tax,
    line_discount_excl_tax, line_discount_incl_tax, net_subtotal_excl_tax, net_subtotal_incl_tax,
    net_unit_price_excl_tax"""


def values_differ(left: str, right: str) -> str:
    return f"coalesce({left}, -1) <> coalesce({right}, -1)"


def multiply_rounded(left: str, right: str) -> str:
    return f"round(coalesce({left}, 0)::DECIMAL(38, 4) * coalesce({right}, 0), 2)"


def percent_of(amount: str, rate: str) -> str:
    return (
        f"round(coalesce({amount}, 0)::DECIMAL(38, 4) * coalesce({rate}, 0) * 0.01, 2)"
    )


def net_price(price: str, discount: str) -> str:
    """Build SQL for ``price - discount / qty_ordered`` to the cent, using integers as DuckDB division is inexact."""
    net_amount = (
        f"coalesce({price}, 0)::DECIMAL(38, 4) * qty_ordered - coalesce({discount}, 0)"
    )
    numerator = f"(({net_amount}) * 100000000)::HUGEINT"
    denominator = "(qty_ordered::DECIMAL(38, 4) * 1000000)::HUGEINT"
    cents = f"(2 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return (
        f"(sign({numerator}) * sign({denominator}) * ({cents}))::DECIMAL(36, 0) * 0.01"
    )


def select_open_lines(scope: str = STANDARD_SCOPE, lines: str = "order_lines") -> str:
    """Build a query for the pending lines of known products in ``scope``."""
    return f"""
    SELECT l.*, issue_date, product_type, price_list_id AS assigned_list
    FROM {lines} l JOIN order_headers USING ({ORDER}) JOIN products USING (product_id)
    WHERE {scope} AND {IS_PENDING}"""


def targets(
    scope: str = STANDARD_SCOPE,
    list_ids: str = "['4', '7']",
    lines: str = "order_lines",
    items: str = "price_list_items",
) -> str:
    """Build a query for open lines that differ from any list price, each with its top-ranked eligible row."""
    return f"""
    SELECT o.*, price_list_id, unit_price AS new_price,
        count(*) OVER line AS candidates,
        count(DISTINCT coalesce(unit_price, -1)) OVER line AS candidate_prices,
        count(*) FILTER ({values_differ("unit_price_excl_tax", "unit_price")}) OVER line AS differing
    FROM ({select_open_lines(scope, lines)}) o JOIN {items} USING (product_id)
    WHERE list_contains({list_ids}, price_list_id)
        AND (unit_price_excl_tax IS NULL OR {values_differ("unit_price_excl_tax", "unit_price")})
    WINDOW line AS (PARTITION BY {LINE_KEY_SQL})
    QUALIFY differing > 0 AND row_number() OVER (
        PARTITION BY {LINE_KEY_SQL} ORDER BY list_position({list_ids}, price_list_id), unit_price NULLS LAST
    ) = 1"""


def with_rates(lines: str) -> str:
    """Build a query adding the order's total tax ``rate`` (null without tax rows) and the line's total discount ``pct``."""
    return f"""
    SELECT * FROM ({lines})
    LEFT JOIN (SELECT {ORDER}, coalesce(sum(tax_rate), 0) AS rate FROM order_taxes GROUP BY ALL)
        USING ({ORDER})
    LEFT JOIN (SELECT {LINE_KEY_SQL}, sum(discount_pct) AS pct FROM order_line_discounts GROUP BY ALL)
        USING ({LINE_KEY_SQL})"""


def recalculate_lines(lines: str) -> str:
    """Build a query recalculating all nine amounts at ``new_price``, retaining the old price and net subtotal."""
    return f"""
    SELECT unit_price_excl_tax AS old_price, net_subtotal_excl_tax AS old_net, * REPLACE (
        new_price AS unit_price_excl_tax,
        tax::DECIMAL(18, 2) AS unit_tax_amount,
        taxed::DECIMAL(18, 2) AS unit_price_incl_tax,
        gross::DECIMAL(18, 2) AS gross_subtotal_excl_tax,
        taxed_gross::DECIMAL(18, 2) AS gross_subtotal_incl_tax,
        discount::DECIMAL(18, 2) AS line_discount_excl_tax,
        taxed_discount::DECIMAL(18, 2) AS line_discount_incl_tax,
        (gross - discount)::DECIMAL(18, 2) AS net_subtotal_excl_tax,
        (taxed_gross - taxed_discount)::DECIMAL(18, 2) AS net_subtotal_incl_tax,
        ({net_price("new_price", "discount")})::DECIMAL(18, 2) AS net_unit_price_excl_tax)
    FROM (
        SELECT *,
            CASE WHEN rate IS NULL THEN unit_tax_amount ELSE {percent_of("new_price", "rate")} END AS tax,
            round(coalesce(new_price, 0) + coalesce(tax, 0), 2) AS taxed,
            {multiply_rounded("new_price", "qty_ordered")} AS gross,
            {multiply_rounded("taxed", "qty_ordered")} AS taxed_gross,
            {percent_of("gross", "pct")} AS discount,
            {percent_of("taxed_gross", "pct")} AS taxed_discount
        FROM ({with_rates(lines)}))"""


def run(targets_query: str, lines: str = "order_lines", prefix: str = "") -> str:
    """Build the CTEs for a run: its ``repriced`` lines, the resulting ``lines_after`` and ``affected`` orders."""
    columns = f"{LINE_KEY_SQL}, product_id, qty_ordered, qty_invoiced, qty_delivered, unit_price_excl_tax"
    return f"""
    {prefix}repriced AS MATERIALIZED ({recalculate_lines(targets_query)}),
    {prefix}lines_after AS (
        SELECT {columns}, {AMOUNT_COLUMNS_SQL} FROM {prefix}repriced
        UNION ALL
        SELECT {columns}, {AMOUNT_COLUMNS_SQL} FROM {lines} ANTI JOIN {prefix}repriced USING ({LINE_KEY_SQL})),
    {prefix}affected AS (
        SELECT {ORDER}, targets,
            sum(coalesce(net_subtotal_excl_tax, 0))::DECIMAL(18, 2) AS new_excl,
            sum(coalesce(net_subtotal_incl_tax, 0))::DECIMAL(18, 2) AS new_incl
        FROM {prefix}lines_after
        JOIN (SELECT {ORDER}, count(*) AS targets FROM {prefix}repriced GROUP BY ALL) USING ({ORDER})
        GROUP BY ALL)"""


STANDARD_TARGETS = targets()
STANDARD_RUN = run(STANDARD_TARGETS)

VALID_CHANGES = """
    SELECT DISTINCT * FROM price_changes
    WHERE price_list_id IS NOT NULL AND product_id IS NOT NULL AND changed_at IS NOT NULL
        AND change_type IN ('set', 'delete') AND coalesce(unit_price, 0) >= 0"""

IS_LATE = "coalesce(epoch_us(received_at) - epoch_us(changed_at) > 86400000000, false)"
IS_LATEST = f"row_number() OVER (PARTITION BY {PRICE_KEY_SQL} ORDER BY changed_at DESC, change_id DESC) = 1"
LATEST_CHANGES = f"SELECT * FROM ({VALID_CHANGES}) QUALIFY {IS_LATEST}"

VALID_POSTINGS = """
    SELECT DISTINCT * FROM order_postings
    WHERE qty IS NOT NULL AND posted_at IS NOT NULL AND posting_type IN ('invoice', 'delivery')"""


def tokens(text: str) -> str:
    return f"list_transform(string_split({text}, ','), lambda token: trim(token, ' '))"


REQUEST_ROWS = f"""
    SELECT request_id, requested_at, o.division_id, o.order_type, o.order_number, line_number,
        unit_price_excl_tax, unit_price, list_position(lists, price_list_id) AS list_rank
    FROM (
        SELECT DISTINCT *, {tokens("divisions")} AS division_codes,
            {tokens("order_types")} AS type_codes, {tokens("price_lists")} AS lists
        FROM reprice_requests) r
    JOIN ({select_open_lines("true")}) o
        ON list_contains(division_codes, division_id) AND list_contains(type_codes, order_type)
        AND issue_date > start_date
        AND (r.product_type IS NULL OR r.product_type = o.product_type)
        AND (r.order_number IS NULL OR r.order_number = o.order_number)
        AND (product_code IS NULL OR product_code = o.product_id)
    JOIN price_list_items i ON i.product_id = o.product_id AND list_contains(lists, price_list_id)"""
"""One row per request, matching line, and item for that line's product in the requested price lists."""

REQUEST_ORDERS = f"""
    SELECT request_id, {ORDER}, count(DISTINCT line_number) AS targets, count(*) AS pairs
    FROM ({REQUEST_ROWS}) WHERE {values_differ("unit_price_excl_tax", "unit_price")} GROUP BY ALL"""
