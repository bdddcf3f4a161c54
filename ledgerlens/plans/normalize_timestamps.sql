-- Raw card stamps with the parsed timestamp.
SELECT card_id, issued AS issued_raw, CASE WHEN regexp_full_match(issued, '[0-9]{6} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime('20' || issued, '%Y%m%d %H:%M:%S') END AS issued FROM card
