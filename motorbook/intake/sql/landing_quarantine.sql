-- The lines that can't become records.
SELECT file_name, line_no, folder,
       CASE WHEN declared = [] THEN 'unknown_folder'
            WHEN is_blank THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN coalesce(object ->> declared[1], '') = '' THEN 'missing_key' END AS reason,
       line_text
FROM parsed_lines
WHERE reason IS NOT NULL
