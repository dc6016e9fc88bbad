-- uses: export_sources_csv
SELECT source_name, column_name, n_rows AS n_loaded, 0::BIGINT AS n_rejected, n_null, n_distinct
FROM export_sources_csv
