-- needs: clean_sales_with_id
SELECT DISTINCT id, gross_margin, margin_pct FROM clean_sales_with_id
