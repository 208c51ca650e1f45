-- Ledger after recording the pending pairs at 2025-06-30.
WITH
cov AS (SELECT DISTINCT archive, lower(table_name) AS t FROM import_ledger WHERE table_name IS NOT NULL UNION SELECT archive, v.t FROM import_ledger, (VALUES ('submission'), ('coverpage'), ('signature'), ('summarypage'), ('othermanager'), ('othermanager2'), ('infotable')) v(t) WHERE table_name IS NULL),
d AS (SELECT archive, 'submission' AS table_name FROM raw_submission UNION ALL SELECT archive, 'coverpage' AS table_name FROM raw_coverpage UNION ALL SELECT archive, 'signature' AS table_name FROM raw_signature UNION ALL SELECT archive, 'summarypage' AS table_name FROM raw_summarypage UNION ALL SELECT archive, 'othermanager' AS table_name FROM raw_othermanager UNION ALL SELECT archive, 'othermanager2' AS table_name FROM raw_othermanager2 UNION ALL SELECT archive, 'infotable' AS table_name FROM raw_infotable),
pend AS (SELECT archive, table_name, count(*) AS rows FROM d WHERE NOT EXISTS (SELECT 1 FROM cov WHERE cov.archive = d.archive AND cov.t = d.table_name) GROUP BY ALL),
u AS (SELECT archive, table_name, timezone('UTC', imported_at) AS imported_at FROM import_ledger UNION ALL SELECT archive, table_name, TIMESTAMP '2025-06-30 00:00:00' FROM pend)
SELECT archive, lower(table_name) AS table_name, max(imported_at) AS imported_at FROM u GROUP BY archive, lower(table_name)
