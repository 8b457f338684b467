-- The columns of both file layouts, under Spark's type names.
-- A view reports every column as nullable, so this holds for files without required columns.
SELECT
    table_name,
    ordinal_position::INT AS ordinal,
    column_name,
    CASE data_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'INTEGER' THEN 'int'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type)
    END AS data_type,
    is_nullable = 'YES' AS nullable
FROM information_schema.columns
WHERE table_name IN ('month_trips', 'legacy_trips')
