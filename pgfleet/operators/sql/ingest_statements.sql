-- Clean statement statistics (DuckDB).
SELECT DISTINCT * FROM statements
