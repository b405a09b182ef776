-- The top-level members of every line that is a JSON object.
SELECT file_name, line_no, folder, landed_at, member.key AS field_name, member.type AS kind,
       member.value ->> '$' AS field_value, list_contains(declared, member.key) AS is_declared
FROM parsed_lines, json_each(object) member
