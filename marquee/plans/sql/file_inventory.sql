SELECT file_name, landed_at, CAST(octet_length(encode(body)) AS BIGINT) AS size_bytes
FROM landing_json
