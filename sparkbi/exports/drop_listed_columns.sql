SELECT * EXCLUDE (email, store_name) FROM user_attributes
