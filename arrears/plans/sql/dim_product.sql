SELECT product_source, product_code, product_name, card_type FROM dim_product
