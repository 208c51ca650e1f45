-- Periods and filing dates per archive.
WITH
s_submission AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(filing_date, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS filing_date, nullif(trim(submissiontype, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS submissiontype, nullif(trim(cik, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS cik, nullif(trim(periodofreport, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS periodofreport FROM raw_submission),
n_submission AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(filing_date, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(filing_date, '-')[3]) = 4 THEN (string_split(filing_date, '-')[3])::INT ELSE (CASE WHEN (string_split(filing_date, '-')[3])::INT <= 68 THEN (string_split(filing_date, '-')[3])::INT + 2000 ELSE (string_split(filing_date, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(filing_date, '-')[3]) = 4 THEN (string_split(filing_date, '-')[3])::INT ELSE (CASE WHEN (string_split(filing_date, '-')[3])::INT <= 68 THEN (string_split(filing_date, '-')[3])::INT + 2000 ELSE (string_split(filing_date, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(filing_date, '-')[2])), (string_split(filing_date, '-')[1])::INT) AS DATE) WHEN regexp_full_match(filing_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(filing_date, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(filing_date, '-')[1])::INT, (string_split(filing_date, '-')[2])::INT, (string_split(filing_date, '-')[3])::INT) AS DATE) END AS filing_date,
    submissiontype AS submissiontype,
    CASE WHEN regexp_full_match(cik, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(cik, '_', '') AS BIGINT) END AS cik,
    CASE WHEN regexp_full_match(periodofreport, '[0-9]{1,2}-[A-Za-z]{3}-([0-9]{2}|[0-9]{4})') AND (CASE WHEN length(string_split(periodofreport, '-')[3]) = 4 THEN (string_split(periodofreport, '-')[3])::INT ELSE (CASE WHEN (string_split(periodofreport, '-')[3])::INT <= 68 THEN (string_split(periodofreport, '-')[3])::INT + 2000 ELSE (string_split(periodofreport, '-')[3])::INT + 1900 END) END) >= 1 THEN try_cast(printf('%04d-%02d-%02d', (CASE WHEN length(string_split(periodofreport, '-')[3]) = 4 THEN (string_split(periodofreport, '-')[3])::INT ELSE (CASE WHEN (string_split(periodofreport, '-')[3])::INT <= 68 THEN (string_split(periodofreport, '-')[3])::INT + 2000 ELSE (string_split(periodofreport, '-')[3])::INT + 1900 END) END), list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(string_split(periodofreport, '-')[2])), (string_split(periodofreport, '-')[1])::INT) AS DATE) WHEN regexp_full_match(periodofreport, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND (string_split(periodofreport, '-')[1])::INT >= 1 THEN try_cast(printf('%04d-%02d-%02d', (string_split(periodofreport, '-')[1])::INT, (string_split(periodofreport, '-')[2])::INT, (string_split(periodofreport, '-')[3])::INT) AS DATE) END AS periodofreport
  FROM s_submission)
SELECT archive, (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) AS window_start, (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN last_day(make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3, 1)) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 16, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 13, 3))), substr(archive, 11, 2)::INT) AS DATE) END) AS window_end, count(DISTINCT accession_number) AS filings,
  count(DISTINCT periodofreport) AS periods, min(periodofreport) AS min_period, max(periodofreport) AS max_period,
  min(filing_date) AS min_filed, max(filing_date) AS max_filed,
  count(DISTINCT CASE WHEN filing_date IS NOT NULL AND (filing_date < (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) OR filing_date > (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN last_day(make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3, 1)) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 16, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 13, 3))), substr(archive, 11, 2)::INT) AS DATE) END)) THEN accession_number END) AS outside_window
FROM n_submission GROUP BY archive
