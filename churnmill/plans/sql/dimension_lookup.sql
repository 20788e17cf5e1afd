SELECT basket_lines.*, product_name, category, base_price, base_price * quantity AS list_amount
FROM basket_lines JOIN products USING (product_id)
