-- Birth date, sex and age as of 2025-11-30 from trimmed six-digit birth numbers.
WITH p AS (
    SELECT client_id, CAST(substr(b, 1, 2) AS INT) AS yy, CAST(substr(b, 3, 2) AS INT) AS mm, CAST(substr(b, 5, 2) AS INT) AS dd
    FROM (SELECT client_id, trim(birth_number) AS b FROM client) c
    WHERE regexp_full_match(b, '[0-9]{6}')
), d AS (
    SELECT client_id,
           CAST(try_strptime(printf('%04d-%02d-%02d', CASE WHEN yy >= 54 THEN 1900 + yy ELSE 2000 + yy END,
                                    CASE WHEN mm > 50 THEN mm - 50 ELSE mm END, dd), '%Y-%m-%d') AS DATE) AS birth_date,
           CASE WHEN mm > 50 THEN 'F' ELSE 'M' END AS sex
    FROM p
)
SELECT c.client_id, d.birth_date, CASE WHEN d.birth_date IS NOT NULL THEN d.sex END AS sex,
       CAST(floor(date_diff('day', d.birth_date, DATE '2025-11-30') / 365.25) AS BIGINT) AS age_years
FROM client c LEFT JOIN d USING (client_id)
