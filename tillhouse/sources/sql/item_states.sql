-- Every known row of every order item; rows of the base table have no change_id and no batch_no.
SELECT * FROM order_items UNION ALL BY NAME SELECT * FROM order_item_changes
