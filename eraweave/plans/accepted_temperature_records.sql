-- Tolerant temperature load: one row per matched line with enough tokens,
-- written for DuckDB over the views layouts and temperature_lines; besides the
-- table's columns it carries the layout and the line's arrival time.
WITH named AS (
    SELECT layout, path_glob, missing_marker,
           list_transform(string_split(declared_schema, ','), lambda x: split_part(x, ' ', 1)) AS fields
    FROM layouts
    WHERE dataset = 'temperature'
),
matches AS (
    SELECT f.file_path, n.layout, n.fields, n.missing_marker,
           count(*) OVER (PARTITION BY f.file_path) AS n_match
    FROM (SELECT DISTINCT file_path FROM temperature_lines) f
    JOIN named n
      ON f.file_path LIKE replace(replace(replace(n.path_glob, '\', '\\'), '_', '\_'), '*', '%') ESCAPE '\'
),
tokens AS (
    SELECT l.station, l.file_path, l.line_no, l.received_at, m.layout, m.fields, m.missing_marker,
           CASE WHEN m.fields[1] = 'filler' AND regexp_matches(regexp_replace(l.line, '^' || chr(65279), ''), '^\s')
                THEN list_concat([''], regexp_extract_all(regexp_replace(l.line, '^' || chr(65279), ''), '\S+'))
                ELSE regexp_extract_all(regexp_replace(l.line, '^' || chr(65279), ''), '\S+') END AS toks
    FROM temperature_lines l
    JOIN matches m ON m.file_path = l.file_path AND m.n_match = 1
),
fields AS (
    SELECT station, file_path, line_no, received_at, layout,
           CASE WHEN list_position(fields, 'year') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'year')] END AS "year",
           CASE WHEN list_position(fields, 'month') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'month')] END AS "month",
           CASE WHEN list_position(fields, 'day') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'day')] END AS "day",
           CASE WHEN list_position(fields, 'temperature_morn') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temperature_morn')] END AS temperature_morn,
           CASE WHEN list_position(fields, 'temperature_noon') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temperature_noon')] END AS temperature_noon,
           CASE WHEN list_position(fields, 'temperature_even') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temperature_even')] END AS temperature_even,
           CASE WHEN list_position(fields, 'temperature_min') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temperature_min')] END AS temperature_min,
           CASE WHEN list_position(fields, 'temperature_max') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temperature_max')] END AS temperature_max,
           CASE WHEN list_position(fields, 'temperature_mean') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temperature_mean')] END AS temperature_mean
    FROM tokens
    WHERE len(toks) >= len(fields)
),
parts AS (
    SELECT *,
           CASE WHEN regexp_full_match("year", '[0-9]{1,9}') AND regexp_full_match("month", '[0-9]{1,9}')
                     AND regexp_full_match("day", '[0-9]{1,9}')
                THEN [CAST("year" AS INTEGER), CAST("month" AS INTEGER), CAST("day" AS INTEGER)] END AS ymd
    FROM fields
)
SELECT station, file_path, line_no, "year", "month", "day",
       temperature_morn, temperature_noon, temperature_even, temperature_min, temperature_max, temperature_mean,
       CASE WHEN ymd[1] BETWEEN 1 AND 9999 AND ymd[2] BETWEEN 1 AND 12 AND ymd[3] >= 1
                 AND ymd[3] <= day(last_day(make_date(ymd[1], least(greatest(ymd[2], 1), 12), 1)))
            THEN make_date(ymd[1], ymd[2], ymd[3]) END AS obs_date,
       layout, received_at
FROM parts
