-- Typed summarypage rows, repeats included.
WITH
s_summarypage AS (SELECT archive, line_no, nullif(trim(accession_number, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS accession_number, nullif(trim(otherincludedmanagerscount, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS otherincludedmanagerscount, nullif(trim(tableentrytotal, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS tableentrytotal, nullif(trim(tablevaluetotal, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS tablevaluetotal, nullif(trim(isconfidentialomitted, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)), '') AS isconfidentialomitted FROM raw_summarypage),
n_summarypage AS (SELECT archive, line_no,
    accession_number AS accession_number,
    CASE WHEN regexp_full_match(otherincludedmanagerscount, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(otherincludedmanagerscount, '_', '') AS INTEGER) END AS other_included_managers,
    CASE WHEN regexp_full_match(tableentrytotal, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(tableentrytotal, '_', '') AS INTEGER) END AS table_entry_total,
    CASE WHEN regexp_full_match(tablevaluetotal, '[+-]?[0-9]+(_[0-9]+)*') THEN try_cast(replace(tablevaluetotal, '_', '') AS BIGINT) END AS table_value_total,
    isconfidentialomitted AS isconfidentialomitted
  FROM s_summarypage)
SELECT archive, line_no, accession_number, other_included_managers, table_entry_total, table_value_total, isconfidentialomitted FROM n_summarypage
