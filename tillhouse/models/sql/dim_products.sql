WITH stocked AS (
    SELECT v.*, coalesce(a.available_quantity, 0) AS unsold, coalesce(a.sold_quantity, 0) AS sold
    FROM $product_versions v
    LEFT JOIN $inventory_availability a ON a.product_id = v.id
)
SELECT scd_id AS product_scd_id, v.id AS product_id, valid_from, valid_to, valid_to IS NULL AS is_current,
       v.name AS product_name, sku, brand, category, department, cost AS product_cost, retail_price,
       retail_price - cost AS profit_margin,
       round((100 * profit_margin / nullif(retail_price, 0))::DECIMAL(28, 9), 2)::DOUBLE AS profit_margin_pct,
       distribution_center_id, c.name AS distribution_center_name, c.latitude AS dc_latitude,
       c.longitude AS dc_longitude,
       unsold AS available_quantity, sold AS sold_quantity, unsold + sold AS total_inventory,
       if(unsold >= 10, 'In Stock', if(unsold > 0, 'Low Stock', 'Out of Stock')) AS stock_status
FROM stocked v
LEFT JOIN distribution_centers c ON c.id = v.distribution_center_id
