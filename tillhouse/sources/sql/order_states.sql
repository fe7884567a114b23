-- Every known row of every order; rows of the base table have no change_id and no batch_no.
SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_changes
