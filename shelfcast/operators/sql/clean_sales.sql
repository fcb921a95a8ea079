-- needs: clean_sales_with_id
SELECT * EXCLUDE (id) FROM clean_sales_with_id
