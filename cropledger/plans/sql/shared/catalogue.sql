SELECT product_code, product_name, category_name FROM products JOIN categories USING (category_id)
