-- Units, revenue, cost and margin of uncancelled current order lines per company, month, condition and model.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines
), l AS (
  SELECT company_id, CAST(date_trunc('month', created_at) AS DATE) AS month, lineitem_price AS price,
         lineitem_quantity AS quantity,
         regexp_replace(regexp_replace(lineitem_sku, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS sku
  FROM ranked WHERE rn = 1 AND cancelled_at IS NULL
), k AS (
  SELECT sku, model, CASE WHEN list_contains(sku_groups, 'stock_new_core') OR list_contains(sku_groups, 'stock_new_segment')
                          THEN 'new' WHEN list_contains(sku_groups, 'stock_open_box') THEN 'open_box' END AS condition
  FROM product_catalog
), s AS (
  SELECT company_id, month, coalesce(k.condition, 'other') AS condition,
         CASE WHEN k.condition IS NOT NULL THEN k.model END AS model,
         sum(quantity) AS units, sum(price * quantity) AS revenue
  FROM l LEFT JOIN k USING (sku) GROUP BY ALL
)
SELECT s.company_id, s.month, s.condition, s.model, s.units, s.revenue, s.units * u.unit_cost AS cost,
       s.revenue - s.units * u.unit_cost AS margin,
       CASE WHEN s.revenue <> 0
            THEN CAST(s.revenue - s.units * u.unit_cost AS DOUBLE) / CAST(s.revenue AS DOUBLE) * 100 END AS margin_pct
FROM s LEFT JOIN unit_values u ON u.model = s.model AND u.condition = s.condition
