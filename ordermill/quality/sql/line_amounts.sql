SELECT column_name, amount, (amount * 100)::BIGINT AS cents
FROM order_items UNPIVOT (amount FOR column_name IN (price, freight_value))
