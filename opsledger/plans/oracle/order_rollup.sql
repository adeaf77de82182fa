-- Per company and order: group values, units, cancellations, discounts, max tax and shipping.
WITH lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) r
  WHERE rn = 1
), clean AS (
  SELECT company_id, order_name, CAST(created_at AS DATE) AS order_date, cancelled_at,
         regexp_replace(regexp_replace(lineitem_sku, '^\s+|\s+$', '', 'g'), '^([0-9]+)\.0$', '\1') AS sku,
         lineitem_price * lineitem_quantity AS value, lineitem_quantity AS quantity,
         discount_amount, taxes, shipping
  FROM lines
), flagged AS (
  SELECT c.*,
         coalesce(list_contains(p.sku_groups, 'core_revenue'), false) AS core_rev,
         coalesce(list_contains(p.sku_groups, 'core_units'), false) AS core_units,
         coalesce(list_contains(p.sku_groups, 'all_products'), false) AS all_prod,
         coalesce(list_contains(p.sku_groups, 'segment'), false) AS seg
  FROM clean c LEFT JOIN product_catalog p ON c.sku = p.sku
)
SELECT company_id, order_name,
       CAST(date_trunc('week', min(order_date)) AS DATE) AS week,
       CAST(sum(CASE WHEN core_rev THEN value ELSE 0 END) AS DECIMAL(38,2)) AS core_value,
       CAST(sum(CASE WHEN all_prod THEN value ELSE 0 END) AS DECIMAL(38,2)) AS all_value,
       CAST(sum(CASE WHEN seg THEN value ELSE 0 END) AS DECIMAL(38,2)) AS segment_value,
       CAST(sum(CASE WHEN core_rev AND cancelled_at IS NULL THEN value ELSE 0 END) AS DECIMAL(38,2)) AS core_net_value,
       CAST(sum(CASE WHEN seg THEN quantity ELSE 0 END) AS BIGINT) AS segment_units,
       CAST(sum(CASE WHEN core_units THEN quantity ELSE 0 END) AS BIGINT) AS gross_units,
       CAST(sum(CASE WHEN cancelled_at IS NOT NULL THEN quantity ELSE 0 END) AS BIGINT) AS cancelled_units,
       CAST(sum(discount_amount) AS DECIMAL(38,2)) AS discounts,
       max(taxes) AS taxes, max(shipping) AS shipping
FROM flagged
GROUP BY company_id, order_name
