-- Included-manager rows losing a key conflict, or with a null key.
WITH
s_othermanager2 AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(sequencenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS sequencenumber, nullif(trim(cik, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS cik, nullif(trim(form13ffilenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS form13ffilenumber, nullif(trim(crdnumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS crdnumber, nullif(trim(secfilenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS secfilenumber, nullif(trim(name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS name FROM raw_othermanager2),
n_othermanager2 AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(sequencenumber, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(sequencenumber, '_', '') AS INTEGER) END AS sequencenumber,
    CASE WHEN regexp_full_match(cik, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(cik, '_', '') AS BIGINT) END AS cik,
    form13ffilenumber AS form13ffilenumber,
    crdnumber AS crdnumber,
    secfilenumber AS secfilenumber,
    name AS name
  FROM s_othermanager2),
w_othermanager2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number, sequencenumber ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_othermanager2 WHERE accession_number IS NOT NULL AND sequencenumber IS NOT NULL) WHERE rn = 1)
SELECT archive, line_no, accession_number, sequencenumber, cik, form13ffilenumber, crdnumber, secfilenumber, name, 'null_key' AS reason FROM n_othermanager2 WHERE accession_number IS NULL OR sequencenumber IS NULL
UNION ALL
SELECT n.archive, n.line_no, n.accession_number, n.sequencenumber, n.cik, n.form13ffilenumber, n.crdnumber, n.secfilenumber, n.name, 'duplicate_key' AS reason
FROM n_othermanager2 n JOIN w_othermanager2 w ON n.accession_number = w.accession_number AND n.sequencenumber = w.sequencenumber
WHERE NOT (n.accession_number IS NOT DISTINCT FROM w.accession_number AND n.sequencenumber IS NOT DISTINCT FROM w.sequencenumber AND n.cik IS NOT DISTINCT FROM w.cik AND n.form13ffilenumber IS NOT DISTINCT FROM w.form13ffilenumber AND n.crdnumber IS NOT DISTINCT FROM w.crdnumber AND n.secfilenumber IS NOT DISTINCT FROM w.secfilenumber AND n.name IS NOT DISTINCT FROM w.name)
