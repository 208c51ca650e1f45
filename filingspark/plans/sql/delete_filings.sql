-- Rows removed and left per table when deleting cik 3000000's filings before 2015.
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
  FROM s_signature),
s_summarypage AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(otherincludedmanagerscount, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS otherincludedmanagerscount, nullif(trim(tableentrytotal, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS tableentrytotal, nullif(trim(tablevaluetotal, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS tablevaluetotal, nullif(trim(isconfidentialomitted, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS isconfidentialomitted FROM raw_summarypage),
n_summarypage AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(otherincludedmanagerscount, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(otherincludedmanagerscount, '_', '') AS INTEGER) END AS other_included_managers,
    CASE WHEN regexp_full_match(tableentrytotal, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(tableentrytotal, '_', '') AS INTEGER) END AS table_entry_total,
    CASE WHEN regexp_full_match(tablevaluetotal, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(tablevaluetotal, '_', '') AS BIGINT) END AS table_value_total,
    isconfidentialomitted AS isconfidentialomitted
  FROM s_summarypage),
s_othermanager AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(othermanager_sk, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS othermanager_sk, nullif(trim(cik, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS cik, nullif(trim(form13ffilenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS form13ffilenumber, nullif(trim(crdnumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS crdnumber, nullif(trim(secfilenumber, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS secfilenumber, nullif(trim(name, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS name FROM raw_othermanager),
n_othermanager AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(othermanager_sk, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(othermanager_sk, '_', '') AS BIGINT) END AS othermanager_sk,
    CASE WHEN regexp_full_match(cik, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(cik, '_', '') AS BIGINT) END AS cik,
    form13ffilenumber AS form13ffilenumber,
    crdnumber AS crdnumber,
    secfilenumber AS secfilenumber,
    name AS name
  FROM s_othermanager),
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
s_infotable AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(infotable_sk, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS infotable_sk, nullif(trim(nameofissuer, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS nameofissuer, nullif(trim(titleofclass, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS titleofclass, nullif(trim(cusip, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS cusip, nullif(trim(figi, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS figi, nullif(trim(value, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS value, nullif(trim(sshprnamt, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS sshprnamt, nullif(trim(sshprnamttype, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS sshprnamttype, nullif(trim(putcall, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS putcall, nullif(trim(investmentdiscretion, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS investmentdiscretion, nullif(trim(othermanager, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS othermanager, nullif(trim(voting_auth_sole, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS voting_auth_sole, nullif(trim(voting_auth_shared, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS voting_auth_shared, nullif(trim(voting_auth_none, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS voting_auth_none FROM raw_infotable),
n_infotable AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(infotable_sk, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(infotable_sk, '_', '') AS BIGINT) END AS infotable_sk,
    nameofissuer AS nameofissuer,
    titleofclass AS titleofclass,
    upper(cusip) AS cusip,
    figi AS figi,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(value, '_', '') AS BIGINT) END AS value,
    CASE WHEN regexp_full_match(sshprnamt, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(sshprnamt, '_', '') AS BIGINT) END AS sshprnamt,
    sshprnamttype AS sshprnamttype,
    putcall AS putcall,
    investmentdiscretion AS investmentdiscretion,
    othermanager AS othermanagers,
    CASE WHEN regexp_full_match(voting_auth_sole, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(voting_auth_sole, '_', '') AS BIGINT) END AS votingauth_sole,
    CASE WHEN regexp_full_match(voting_auth_shared, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(voting_auth_shared, '_', '') AS BIGINT) END AS votingauth_shared,
    CASE WHEN regexp_full_match(voting_auth_none, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(voting_auth_none, '_', '') AS BIGINT) END AS votingauth_none
  FROM s_infotable),
w_submission AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_submission WHERE accession_number IS NOT NULL) WHERE rn = 1),
w_coverpage AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_coverpage WHERE accession_number IS NOT NULL) WHERE rn = 1),
w_signature AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_signature WHERE accession_number IS NOT NULL) WHERE rn = 1),
w_summarypage AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_summarypage WHERE accession_number IS NOT NULL) WHERE rn = 1),
w_othermanager AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number, othermanager_sk ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_othermanager WHERE accession_number IS NOT NULL AND othermanager_sk IS NOT NULL) WHERE rn = 1),
w_othermanager2 AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number, sequencenumber ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_othermanager2 WHERE accession_number IS NOT NULL AND sequencenumber IS NOT NULL) WHERE rn = 1),
w_infotable AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number, infotable_sk ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_infotable WHERE accession_number IS NOT NULL AND infotable_sk IS NOT NULL) WHERE rn = 1),
gone AS (SELECT accession_number FROM w_submission WHERE cik = 3000000 AND periodofreport < DATE '2015-01-01')
SELECT 'submission' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_submission
UNION ALL
SELECT 'coverpage' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_coverpage
UNION ALL
SELECT 'signature' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_signature
UNION ALL
SELECT 'summarypage' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_summarypage
UNION ALL
SELECT 'othermanager' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_othermanager
UNION ALL
SELECT 'othermanager2' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_othermanager2
UNION ALL
SELECT 'infotable' AS table_name, count(*) FILTER (WHERE accession_number IN (SELECT accession_number FROM gone)) AS removed, count(*) FILTER (WHERE accession_number NOT IN (SELECT accession_number FROM gone)) AS remaining FROM w_infotable
