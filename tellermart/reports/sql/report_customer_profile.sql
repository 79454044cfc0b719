SELECT * EXCLUDE (customer_id) FROM review_records WHERE customer_id = 'CU0000000001'
