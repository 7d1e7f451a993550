"""DuckDB SQL implementations of the reprice request reports."""

from pricewright.operators.rules_sql import ORDER, REQUEST_ORDERS, tokens

TOKEN_MATCHES = " UNION ALL ".join(
    f"""
    SELECT request_id, '{list_name}' AS list_name, token_position::INT AS token_position, token,
        (SELECT count(*) FROM {table} WHERE {column} = token) AS matching_rows
    FROM (
        SELECT request_id, unnest(codes) AS token, generate_subscripts(codes, 1) AS token_position
        FROM (SELECT DISTINCT request_id, {tokens(list_name)} AS codes FROM reprice_requests))"""
    for list_name, table, column in [
        ("divisions", "order_lines", "division_id"),
        ("order_types", "order_lines", "order_type"),
        ("price_lists", "price_list_items", "price_list_id"),
    ]
)

REQUEST_SIZES = f"""
SELECT request_id, coalesce(sum(pairs), 0)::BIGINT AS target_lines,
    coalesce(sum(targets), 0)::BIGINT AS targets, count(order_number) AS affected_orders
FROM (SELECT DISTINCT request_id FROM reprice_requests)
LEFT JOIN ({REQUEST_ORDERS}) USING (request_id) GROUP BY ALL"""

CONFLICT_GROUPS = f"""
WITH RECURSIVE
touched AS MATERIALIZED ({REQUEST_ORDERS}),
conflicts AS MATERIALIZED (
    SELECT DISTINCT a.request_id AS one, b.request_id AS other
    FROM touched a JOIN touched b USING ({ORDER})),
reach AS (
    SELECT request_id, request_id AS reached FROM reprice_requests
    UNION
    SELECT request_id, other FROM reach JOIN conflicts ON one = reached)
SELECT request_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
