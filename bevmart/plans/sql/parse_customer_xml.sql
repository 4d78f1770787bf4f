SELECT doc_id, received_at, customer_id, name, customer_type, birth_date, street, city, geo_id FROM valid_docs
