-- The data lines of the CSV exports, decoded, split and typed.
WITH bytes AS (
    SELECT file_id, line_no, [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(raw_line), '..')] AS codes
    FROM ledger_lines WHERE line_no <> 1 AND octet_length(raw_line) > 0
), decoded AS (
    -- The text holds code page 1252 from byte 128 to 159, with a hyphen for each unassigned byte.
    SELECT *, array_to_string([CASE WHEN code BETWEEN 128 AND 159 AND code NOT IN (129, 141, 143, 144, 157)
                                    THEN '€-‚ƒ„…†‡ˆ‰Š‹Œ-Ž--‘’“”•–—˜™š›œ-žŸ'[code - 127]
                                    ELSE chr(code) END FOR code IN codes], '') AS line_text
    FROM bytes
), split AS (
    SELECT *, [nullif(CASE WHEN field[2] = '"' THEN replace(regexp_extract(field, '^,"((?:[^"]|"")*)', 1), '""', '"')
                           ELSE field[2:] END, '')
               FOR field IN regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*)?[^,]*')] AS cells
    FROM decoded
), trimmed AS (
    SELECT *, trim(cells[2], ' ') AS day, replace(trim(cells[7], ' '), ',', '') AS number FROM split
)
SELECT file_id, line_no, line_text, cells, cells[1] AS scenario,
       CASE WHEN regexp_matches(day, '^0000|/0000$') THEN NULL
            WHEN regexp_full_match(day, '\d\d?/\d\d?/\d{4}') THEN try_strptime(day, '%m/%d/%Y')::DATE
            WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
            THEN try_cast(day[1:10] AS DATE) END AS entry_date,
       cells[3] AS series_id, cells[4] AS account, cells[5] AS group_name, cells[6] AS series,
       CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(number AS DOUBLE)) THEN try_cast(number AS DOUBLE) END AS amount
FROM trimmed
