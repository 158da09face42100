WITH split AS (
    SELECT file_name, line_no,
        regexp_full_match(line_text, '(("([^"]|"")*"|[^",]*),){4}("([^"]|"")*"|[^",]*)') AS sound,
        [
            nullif(if(token LIKE '"%', replace(token[2:-2], '""', '"'), token), '')
            FOR token IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS tokens
    FROM late_csv_lines
    WHERE line_text NOT IN ('', 'building_id,ts,energy,consumption,unit')
), records AS (
    SELECT file_name, line_no, sound, if(sound, tokens, NULL) AS fields FROM split
)
SELECT file_name, line_no,
    CASE
        WHEN NOT sound THEN 'malformed'
        WHEN fields[1] IS NULL OR fields[3] IS NULL OR fields[5] IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS line_status,
    fields[1] AS building_id, fields[2] AS ts, fields[3] AS energy, fields[4] AS consumption,
    fields[5] AS unit
FROM records
