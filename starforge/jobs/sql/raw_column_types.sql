-- Column names and types of the raw arrival and demographics inputs.
SELECT table_name, CAST(column_index AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM duckdb_columns() WHERE table_name IN ('immigration_records', 'city_demographics')
