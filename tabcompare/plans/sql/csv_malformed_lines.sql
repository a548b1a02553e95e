-- Record lines whose field count (commas outside quotes) differs from the header's.
WITH lines AS (
    SELECT file_id, line_no, regexp_replace(line, '\r$', '') AS text FROM manifest_lines
),
counted AS (
    SELECT file_id, line_no, text,
           len(string_split(regexp_replace(text, '"[^"]*("|$)', '', 'g'), ',')) AS n_fields
    FROM lines
),
headers AS (SELECT file_id, n_fields AS expected FROM counted WHERE line_no = 1)
SELECT c.file_id, CAST(c.line_no AS INTEGER) AS line_no, CAST(c.n_fields AS INTEGER) AS n_fields
FROM counted c JOIN headers h USING (file_id)
WHERE c.line_no > 1 AND c.text <> '' AND c.n_fields <> h.expected
