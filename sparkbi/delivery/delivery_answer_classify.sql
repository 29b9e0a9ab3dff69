SELECT call_id, service, user_key, api_status, coalesce(message, title) AS detail, ok FROM calls
