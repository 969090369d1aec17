SELECT seq, ip, user_id, ts, method, url
FROM ({{decoded_requests}})
