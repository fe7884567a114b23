WITH copied AS (
    SELECT * FROM $order_states QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id NULLS FIRST) = 1
)
SELECT order_id, a.status AS raw_status, b.status AS source_status,
       concat_ws(',',
           if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
           if(a.delivered_at IS DISTINCT FROM b.delivered_at, 'delivered_at', NULL),
           if(a.gender IS DISTINCT FROM b.gender, 'gender', NULL),
           if(a.num_of_item IS DISTINCT FROM b.num_of_item, 'num_of_item', NULL),
           if(a.returned_at IS DISTINCT FROM b.returned_at, 'returned_at', NULL),
           if(a.shipped_at IS DISTINCT FROM b.shipped_at, 'shipped_at', NULL),
           if(a.status IS DISTINCT FROM b.status, 'status', NULL),
           if(a.updated_at IS DISTINCT FROM b.updated_at, 'updated_at', NULL),
           if(a.user_id IS DISTINCT FROM b.user_id, 'user_id', NULL)) AS changed_columns,
       date_sub('second', a.updated_at, b.updated_at) AS seconds_behind
FROM copied a JOIN $latest_orders b USING (order_id)
WHERE changed_columns <> ''
