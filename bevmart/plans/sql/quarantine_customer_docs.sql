SELECT doc_id, received_at, reason, payload FROM docs WHERE reason IS NOT NULL
