SELECT * FROM landed_records WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
