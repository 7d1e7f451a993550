"""DuckDB SQL equivalents of the impact reports."""

from pricewright.operators.rules_sql import (
    LINE_KEY_SQL,
    ORDER,
    STANDARD_RUN,
    percent_of,
    recalculate_lines,
    targets,
)

_NET_DELTA = "net_subtotal_excl_tax - coalesce(old_net, 0)"

IMPACT_BY_MONTH = f"""
WITH {STANDARD_RUN}
SELECT coalesce(division, 'ALL') AS division_id, coalesce(period, 'ALL') AS issue_month,
    count(*) AS targets, count(DISTINCT ({ORDER})) AS affected_orders,
    coalesce(sum(old_net), 0) AS old_net, coalesce(sum(net_subtotal_excl_tax), 0) AS new_net,
    coalesce(sum({_NET_DELTA}), 0) AS net_change
FROM (SELECT *, division_id AS division, strftime(issue_date, '%Y-%m') AS period FROM repriced)
GROUP BY ROLLUP (division, period)"""

TOP_ORDERS = f"""
WITH {STANDARD_RUN}
SELECT {ORDER},
    (row_number() OVER (PARTITION BY division_id ORDER BY abs(net_change) DESC, order_number))::INT
        AS place,
    targets, net_change
FROM (SELECT {ORDER}, count(*) AS targets, sum({_NET_DELTA}) AS net_change FROM repriced GROUP BY ALL)
QUALIFY place <= 20"""

PRODUCT_RANKING = f"""
WITH {STANDARD_RUN}
SELECT product_id, moved, row_number() OVER w AS place,
    (sum(moved) OVER w)::DOUBLE / nullif(sum(moved) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT product_id, sum(abs({_NET_DELTA})) AS moved FROM repriced GROUP BY ALL)
WINDOW w AS (ORDER BY moved DESC, product_id)"""

TAX_IMPACT = f"""
WITH {STANDARD_RUN}
SELECT tax_code, tax_rate, count(*) AS row_count,
    sum(coalesce(taxable_amount, 0)) AS old_base, sum(new_excl) AS new_base,
    sum(coalesce(tax_amount, 0)) AS old_tax, sum({percent_of("new_excl", "tax_rate")}) AS new_tax
FROM order_taxes JOIN affected USING ({ORDER}) GROUP BY ALL"""

TOTAL_BRIDGE = f"""
WITH {STANDARD_RUN},
at_old_prices AS ({recalculate_lines(f"SELECT * REPLACE (unit_price_excl_tax AS new_price) FROM ({targets()})")}),
effects AS (
    SELECT {ORDER}, sum(o.net_subtotal_excl_tax - coalesce(o.old_net, 0)) AS line_correction,
        sum(r.net_subtotal_excl_tax - o.net_subtotal_excl_tax) AS price_effect
    FROM repriced r JOIN at_old_prices o USING ({LINE_KEY_SQL}) GROUP BY ALL)
SELECT {ORDER}, targets, coalesce(total_excl_tax, 0) AS old_total,
    new_excl - price_effect - line_correction - old_total AS header_correction,
    line_correction, price_effect, new_excl AS new_total
FROM effects JOIN affected USING ({ORDER}) JOIN order_headers USING ({ORDER})"""

AMOUNTS_DUE = f"""
WITH {STANDARD_RUN}
SELECT {ORDER}, new_excl AS total_excl_tax, {percent_of("new_excl", "granted")} AS header_discount,
    {percent_of("new_excl - header_discount", "rate")} AS tax, new_excl - header_discount + tax AS amount_due
FROM affected
LEFT JOIN (SELECT {ORDER}, sum(tax_rate) AS rate FROM order_taxes GROUP BY ALL) USING ({ORDER})
LEFT JOIN (
    SELECT {ORDER}, sum(discount_pct) AS granted FROM order_header_discounts WHERE discount_pct > 0
    GROUP BY ALL) USING ({ORDER})"""

DISCOUNT_SHARES = f"""
WITH {STANDARD_RUN},
positions AS (
    SELECT {LINE_KEY_SQL}, gross, discount_seq, coalesce(sum(discount_pct), 0) AS discount_pct
    FROM repriced JOIN order_line_discounts USING ({LINE_KEY_SQL}) GROUP BY ALL),
running AS (
    SELECT *, {percent_of("gross", "sum(discount_pct) OVER w")} AS so_far
    FROM positions WINDOW w AS (PARTITION BY {LINE_KEY_SQL} ORDER BY discount_seq NULLS LAST))
SELECT {LINE_KEY_SQL}, discount_seq, discount_pct::DECIMAL(19, 4) AS discount_pct,
    (so_far - lag(so_far, 1, 0) OVER w)::DECIMAL(18, 2) AS share_excl_tax
FROM running WINDOW w AS (PARTITION BY {LINE_KEY_SQL} ORDER BY discount_seq NULLS LAST)"""
