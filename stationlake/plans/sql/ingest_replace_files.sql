SELECT * FROM bronze_readings WHERE source_file NOT IN (SELECT source_file FROM csv_lines)
UNION ALL
SELECT * FROM ${ingest_bronze}
