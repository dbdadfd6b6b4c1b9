-- stored_table_compaction: DuckDB reference over the tables as views.
SELECT folder, table_path, version, bytes FROM store_folders f
WHERE (SELECT count(DISTINCT version) FROM store_folders g
       WHERE g.table_path = f.table_path AND g.version > f.version AND g.committed_at IS NOT NULL) >= 3
