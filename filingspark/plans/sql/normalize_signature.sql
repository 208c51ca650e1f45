-- Typed signature rows, repeats included.
WITH
s_signature AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS name, nullif(trim(title, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS title, nullif(trim(phone, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS phone, nullif(trim(signature, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS signature, nullif(trim(city, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS city, nullif(trim(stateorcountry, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS stateorcountry, nullif(trim(signaturedate, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS signaturedate FROM raw_signature),
n_signature AS (SELECT archive, line_no,
    accession_number AS accession_number,
    name AS name,
    title AS title,
    phone AS phone,
    signature AS signature,
    city AS city,
    stateorcountry AS stateorcountry,
    CASE WHEN regexp_full_match(signaturedate, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(signaturedate, '-')[3]) = 4 THEN (string_split(signaturedate, '-')[3])::INT ELSE (CASE WHEN (string_split(signaturedate, '-')[3])::INT <= 68 THEN (string_split(signaturedate, '-')[3])::INT + 2000 ELSE (string_split(signaturedate, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(signaturedate, '-')[3]) = 4 THEN (string_split(signaturedate, '-')[3])::INT ELSE (CASE WHEN (string_split(signaturedate, '-')[3])::INT <= 68 THEN (string_split(signaturedate, '-')[3])::INT + 2000 ELSE (string_split(signaturedate, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(signaturedate, '-')[2])), (string_split(signaturedate, '-')[1])::INT) AS DATE) WHEN regexp_full_match(signaturedate, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(signaturedate, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(signaturedate, '-')[1])::INT, (string_split(signaturedate, '-')[2])::INT, (string_split(signaturedate, '-')[3])::INT) AS DATE) END AS signaturedate
  FROM s_signature)
SELECT archive, line_no, accession_number, name, title, phone, signature, city, stateorcountry, signaturedate FROM n_signature
