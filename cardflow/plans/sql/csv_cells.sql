-- One row per record of the drop and name in its file's header.
WITH split AS (
    SELECT *, min(line_id) OVER (PARTITION BY table_name, file_name) AS header_id,
           list_transform(
               regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
               lambda raw: if(raw LIKE '"%',
                              replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"'),
                              raw)) AS fields
    FROM csv_lines
), headers AS (
    SELECT header_id, name, max(position) AS position
    FROM (SELECT header_id, unnest(fields) AS name, generate_subscripts(fields, 1) AS position
          FROM split WHERE line_id = header_id)
    GROUP BY ALL
), cells AS (
    SELECT table_name, file_name, line_id, name, nullif(fields[position], '') AS text
    FROM split JOIN headers USING (header_id)
    WHERE line_id <> header_id AND line <> ''
)
SELECT * FROM {typed_cells}
