-- The undeclared fields. DuckDB respells numbers such as 1.50, which the job keeps as written.
SELECT file_name, line_no, field_name, folder, field_value FROM line_members WHERE NOT is_declared
