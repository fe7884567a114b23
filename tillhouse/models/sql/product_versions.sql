-- The type 2 history of the catalog: every id is looked up in every run and compared with the run before.
WITH grid AS (
    SELECT ids.id, runs.extracted_at AS run, e.id IS NOT NULL AS present,
           e.cost, e.category, e.name, e.brand, e.retail_price, e.department, e.sku, e.distribution_center_id
    FROM (SELECT DISTINCT id, 1 AS series FROM product_extracts) ids
    JOIN (SELECT DISTINCT extracted_at, 1 AS series FROM product_extracts) runs USING (series)
    LEFT JOIN product_extracts e ON e.id = ids.id AND e.extracted_at = runs.extracted_at
), states AS (
    SELECT *, struct_pack(present, cost, category, name, brand, retail_price, department, sku,
           distribution_center_id) AS state
    FROM grid
), turns AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY run)
)
SELECT md5(id || '|' || run) AS scd_id, id, cost, category, name, brand, retail_price, department, sku,
       distribution_center_id, run AS valid_from, lead(run) OVER (PARTITION BY id ORDER BY run) AS valid_to
FROM turns
QUALIFY present
