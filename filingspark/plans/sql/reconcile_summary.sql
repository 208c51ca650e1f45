-- Declared totals against actual rows.
WITH
s_summarypage AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(otherincludedmanagerscount, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS otherincludedmanagerscount, nullif(trim(tableentrytotal, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS tableentrytotal, nullif(trim(tablevaluetotal, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS tablevaluetotal, nullif(trim(isconfidentialomitted, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS isconfidentialomitted FROM raw_summarypage),
n_summarypage AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(otherincludedmanagerscount, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(otherincludedmanagerscount, '_', '') AS INTEGER) END AS other_included_managers,
    CASE WHEN regexp_full_match(tableentrytotal, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(tableentrytotal, '_', '') AS INTEGER) END AS table_entry_total,
    CASE WHEN regexp_full_match(tablevaluetotal, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(tablevaluetotal, '_', '') AS BIGINT) END AS table_value_total,
    isconfidentialomitted AS isconfidentialomitted
  FROM s_summarypage),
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
w_summarypage AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_summarypage WHERE accession_number IS NOT NULL) WHERE rn = 1),
w_infotable AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number, infotable_sk ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_infotable WHERE accession_number IS NOT NULL AND infotable_sk IS NOT NULL) WHERE rn = 1),
act AS (SELECT accession_number, count(*) AS actual_entries, coalesce(sum(value), 0)::BIGINT AS actual_value FROM w_infotable GROUP BY ALL),
mg AS (SELECT accession_number, count(*) AS actual_managers FROM (SELECT DISTINCT accession_number, sequencenumber, cik, form13ffilenumber, crdnumber, secfilenumber, name FROM n_othermanager2 WHERE accession_number IS NOT NULL) GROUP BY ALL),
sp AS (SELECT accession_number, table_entry_total AS de, table_value_total AS dv, other_included_managers AS dm FROM w_summarypage),
fo AS (SELECT coalesce(sp.accession_number, act.accession_number) AS accession_number, de, dv, dm, coalesce(act.actual_entries, 0)::BIGINT AS ae, coalesce(act.actual_value, 0)::BIGINT AS av FROM sp FULL OUTER JOIN act ON sp.accession_number = act.accession_number)
SELECT fo.accession_number, de AS declared_entries, ae AS actual_entries, de = ae AS entries_match,
  dv AS declared_value, av AS actual_value, dv = av AS value_match,
  dm AS declared_managers, coalesce(mg.actual_managers, 0)::BIGINT AS actual_managers, dm = coalesce(mg.actual_managers, 0) AS managers_match
FROM fo LEFT JOIN mg ON fo.accession_number = mg.accession_number
