-- Ledger rows removed by clearing.
SELECT count(*) AS removed FROM import_ledger
