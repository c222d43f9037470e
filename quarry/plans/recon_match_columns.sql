-- Source columns that the target has with the same name and type, from the
-- catalog's column listings (types written with Spark's simple names).
WITH s AS (SELECT column_name, data_type, ordinal_position FROM information_schema.columns
           WHERE table_name = 'cust_profile_src'),
t AS (SELECT column_name, data_type FROM information_schema.columns WHERE table_name = 'cust_profile_trg')
SELECT s.column_name,
       CASE s.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'FLOAT' THEN 'float' WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(s.data_type) END AS data_type,
       CAST(s.ordinal_position AS INTEGER) AS position
FROM s JOIN t ON s.column_name = t.column_name AND s.data_type = t.data_type
