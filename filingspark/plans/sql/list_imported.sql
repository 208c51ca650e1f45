-- Imported archives, newest first.
SELECT archive, max(timezone('UTC', imported_at)) AS imported_at,
  coalesce(list_sort(list(DISTINCT lower(table_name)) FILTER (WHERE table_name IS NOT NULL)), []) AS tables,
  bool_or(table_name IS NULL) AS whole_archive
FROM import_ledger GROUP BY archive ORDER BY imported_at DESC, archive
