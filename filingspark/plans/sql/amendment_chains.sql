-- Amendment chains per manager and period.
WITH
s_submission AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(filing_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filing_date, nullif(trim(submissiontype, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS submissiontype, nullif(trim(cik, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS cik, nullif(trim(periodofreport, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS periodofreport FROM raw_submission),
n_submission AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(filing_date, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(filing_date, '-')[3]) = 4 THEN (string_split(filing_date, '-')[3])::INT ELSE (CASE WHEN (string_split(filing_date, '-')[3])::INT <= 68 THEN (string_split(filing_date, '-')[3])::INT + 2000 ELSE (string_split(filing_date, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(filing_date, '-')[3]) = 4 THEN (string_split(filing_date, '-')[3])::INT ELSE (CASE WHEN (string_split(filing_date, '-')[3])::INT <= 68 THEN (string_split(filing_date, '-')[3])::INT + 2000 ELSE (string_split(filing_date, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(filing_date, '-')[2])), (string_split(filing_date, '-')[1])::INT) AS DATE) WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(filing_date, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(filing_date, '-')[1])::INT, (string_split(filing_date, '-')[2])::INT, (string_split(filing_date, '-')[3])::INT) AS DATE) END AS filing_date,
    submissiontype AS submissiontype,
    CASE WHEN regexp_full_match(cik, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(cik, '_', '') AS BIGINT) END AS cik,
    CASE WHEN regexp_full_match(periodofreport, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(periodofreport, '-')[3]) = 4 THEN (string_split(periodofreport, '-')[3])::INT ELSE (CASE WHEN (string_split(periodofreport, '-')[3])::INT <= 68 THEN (string_split(periodofreport, '-')[3])::INT + 2000 ELSE (string_split(periodofreport, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(periodofreport, '-')[3]) = 4 THEN (string_split(periodofreport, '-')[3])::INT ELSE (CASE WHEN (string_split(periodofreport, '-')[3])::INT <= 68 THEN (string_split(periodofreport, '-')[3])::INT + 2000 ELSE (string_split(periodofreport, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(periodofreport, '-')[2])), (string_split(periodofreport, '-')[1])::INT) AS DATE) WHEN regexp_full_match(periodofreport, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(periodofreport, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(periodofreport, '-')[1])::INT, (string_split(periodofreport, '-')[2])::INT, (string_split(periodofreport, '-')[3])::INT) AS DATE) END AS periodofreport
  FROM s_submission),
s_coverpage AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(reportcalendarorquarter, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS reportcalendarorquarter, nullif(trim(isamendment, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS isamendment, nullif(trim(amendmentno, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS amendmentno, nullif(trim(amendmenttype, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS amendmenttype, nullif(trim(confdeniedexpired, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS confdeniedexpired, nullif(trim(datedeniedexpired, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS datedeniedexpired, nullif(trim(datereported, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS datereported, nullif(trim(reasonfornonconfidentiality, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS reasonfornonconfidentiality, nullif(trim(filingmanager_name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filingmanager_name, nullif(trim(filingmanager_street1, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filingmanager_street1, nullif(trim(filingmanager_street2, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filingmanager_street2, nullif(trim(filingmanager_city, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filingmanager_city, nullif(trim(filingmanager_stateorcountry, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filingmanager_stateorcountry, nullif(trim(filingmanager_zipcode, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filingmanager_zipcode, nullif(trim(reporttype, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS reporttype, nullif(trim(form13ffilenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS form13ffilenumber, nullif(trim(crdnumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS crdnumber, nullif(trim(secfilenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS secfilenumber, nullif(trim(provideinfoforinstruction5, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS provideinfoforinstruction5, nullif(trim(additionalinformation, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS additionalinformation FROM raw_coverpage),
n_coverpage AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(reportcalendarorquarter, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(reportcalendarorquarter, '-')[3]) = 4 THEN (string_split(reportcalendarorquarter, '-')[3])::INT ELSE (CASE WHEN (string_split(reportcalendarorquarter, '-')[3])::INT <= 68 THEN (string_split(reportcalendarorquarter, '-')[3])::INT + 2000 ELSE (string_split(reportcalendarorquarter, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(reportcalendarorquarter, '-')[3]) = 4 THEN (string_split(reportcalendarorquarter, '-')[3])::INT ELSE (CASE WHEN (string_split(reportcalendarorquarter, '-')[3])::INT <= 68 THEN (string_split(reportcalendarorquarter, '-')[3])::INT + 2000 ELSE (string_split(reportcalendarorquarter, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(reportcalendarorquarter, '-')[2])), (string_split(reportcalendarorquarter, '-')[1])::INT) AS DATE) WHEN regexp_full_match(reportcalendarorquarter, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(reportcalendarorquarter, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(reportcalendarorquarter, '-')[1])::INT, (string_split(reportcalendarorquarter, '-')[2])::INT, (string_split(reportcalendarorquarter, '-')[3])::INT) AS DATE) END AS reportcalendarorquarter,
    isamendment AS isamendment,
    CASE WHEN regexp_full_match(amendmentno, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(amendmentno, '_', '') AS INTEGER) END AS amendmentno,
    amendmenttype AS amendmenttype,
    confdeniedexpired AS confdeniedexpired,
    CASE WHEN regexp_full_match(datedeniedexpired, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(datedeniedexpired, '-')[3]) = 4 THEN (string_split(datedeniedexpired, '-')[3])::INT ELSE (CASE WHEN (string_split(datedeniedexpired, '-')[3])::INT <= 68 THEN (string_split(datedeniedexpired, '-')[3])::INT + 2000 ELSE (string_split(datedeniedexpired, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(datedeniedexpired, '-')[3]) = 4 THEN (string_split(datedeniedexpired, '-')[3])::INT ELSE (CASE WHEN (string_split(datedeniedexpired, '-')[3])::INT <= 68 THEN (string_split(datedeniedexpired, '-')[3])::INT + 2000 ELSE (string_split(datedeniedexpired, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(datedeniedexpired, '-')[2])), (string_split(datedeniedexpired, '-')[1])::INT) AS DATE) WHEN regexp_full_match(datedeniedexpired, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(datedeniedexpired, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(datedeniedexpired, '-')[1])::INT, (string_split(datedeniedexpired, '-')[2])::INT, (string_split(datedeniedexpired, '-')[3])::INT) AS DATE) END AS datedeniedexpired,
    CASE WHEN regexp_full_match(datereported, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(datereported, '-')[3]) = 4 THEN (string_split(datereported, '-')[3])::INT ELSE (CASE WHEN (string_split(datereported, '-')[3])::INT <= 68 THEN (string_split(datereported, '-')[3])::INT + 2000 ELSE (string_split(datereported, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(datereported, '-')[3]) = 4 THEN (string_split(datereported, '-')[3])::INT ELSE (CASE WHEN (string_split(datereported, '-')[3])::INT <= 68 THEN (string_split(datereported, '-')[3])::INT + 2000 ELSE (string_split(datereported, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(datereported, '-')[2])), (string_split(datereported, '-')[1])::INT) AS DATE) WHEN regexp_full_match(datereported, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(datereported, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(datereported, '-')[1])::INT, (string_split(datereported, '-')[2])::INT, (string_split(datereported, '-')[3])::INT) AS DATE) END AS datereported,
    reasonfornonconfidentiality AS reasonfornonconfidentiality,
    filingmanager_name AS filingmanager_name,
    filingmanager_street1 AS filingmanager_street1,
    filingmanager_street2 AS filingmanager_street2,
    filingmanager_city AS filingmanager_city,
    filingmanager_stateorcountry AS filingmanager_stateorcountry,
    filingmanager_zipcode AS filingmanager_zipcode,
    reporttype AS reporttype,
    form13ffilenumber AS form13ffilenumber,
    crdnumber AS crdnumber,
    secfilenumber AS secfilenumber,
    provideinfoforinstruction5 AS provideinfoforinstruction5,
    additionalinformation AS additionalinformation
  FROM s_coverpage),
w_submission AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_submission WHERE accession_number IS NOT NULL) WHERE rn = 1),
w_coverpage AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_coverpage WHERE accession_number IS NOT NULL) WHERE rn = 1),
chain0 AS (SELECT s.accession_number, s.cik, s.periodofreport, s.filing_date, s.submissiontype, c.amendmentno, c.amendmenttype, coalesce(upper(c.amendmenttype) = 'NEW HOLDINGS', false) AS is_new, row_number() OVER (PARTITION BY s.cik, s.periodofreport ORDER BY s.filing_date NULLS FIRST, coalesce(c.amendmentno, 0), s.accession_number) AS pos FROM w_submission s LEFT JOIN w_coverpage c USING (accession_number) WHERE upper(s.submissiontype) LIKE '13F-HR%' AND s.cik IS NOT NULL AND s.periodofreport IS NOT NULL),
chain AS (SELECT *, (max(CASE WHEN NOT is_new THEN pos END) OVER (PARTITION BY cik, periodofreport)) AS last_base FROM chain0)
SELECT cik, periodofreport, count(*) AS filings,
  count(*) FILTER (WHERE NOT upper(submissiontype) LIKE '%/A') AS originals,
  count(*) FILTER (WHERE upper(amendmenttype) = 'RESTATEMENT') AS restatements,
  count(*) FILTER (WHERE is_new) AS new_holdings,
  count(*) FILTER (WHERE last_base IS NULL OR pos >= last_base) AS kept,
  arg_max(accession_number, pos) AS last_accession, min(filing_date) AS first_filed, max(filing_date) AS last_filed
FROM chain GROUP BY cik, periodofreport
