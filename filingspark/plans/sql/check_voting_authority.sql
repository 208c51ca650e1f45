-- Equity holdings whose voting authority misses the share count.
WITH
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
w_infotable AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY accession_number, infotable_sk ORDER BY (CASE WHEN regexp_matches(archive, '^[0-9]{4}[qQ][1-4]_') THEN make_date(substr(archive, 1, 4)::INT, substr(archive, 6, 1)::INT * 3 - 2, 1) WHEN regexp_matches(archive, '^[0-9]{2}[A-Za-z]{3}[0-9]{4}-[0-9]{2}[A-Za-z]{3}[0-9]{4}_') THEN try_cast(printf('%04d-%02d-%02d', substr(archive, 6, 4)::INT, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(substr(archive, 3, 3))), substr(archive, 1, 2)::INT) AS DATE) END) NULLS LAST, archive, line_no) AS rn FROM n_infotable WHERE accession_number IS NOT NULL AND infotable_sk IS NOT NULL) WHERE rn = 1)
SELECT accession_number, infotable_sk, sshprnamt,
  (coalesce(votingauth_sole, 0) + coalesce(votingauth_shared, 0) + coalesce(votingauth_none, 0))::BIGINT AS voting_total,
  (coalesce(votingauth_sole, 0) + coalesce(votingauth_shared, 0) + coalesce(votingauth_none, 0) - sshprnamt)::BIGINT AS difference
FROM w_infotable WHERE upper(sshprnamttype) = 'SH' AND putcall IS NULL AND sshprnamt IS NOT NULL
  AND abs(coalesce(votingauth_sole, 0) + coalesce(votingauth_shared, 0) + coalesce(votingauth_none, 0) - sshprnamt) > 0
