-- Tolerant pressure load: one row per matched line with enough tokens,
-- written for DuckDB over the views layouts and pressure_lines; besides the
-- table's columns it carries the layout and the line's arrival time.
WITH named AS (
    SELECT layout, path_glob, missing_marker,
           list_transform(string_split(declared_schema, ','), lambda x: split_part(x, ' ', 1)) AS fields
    FROM layouts
    WHERE dataset = 'pressure'
),
matches AS (
    SELECT f.file_path, n.layout, n.fields, n.missing_marker,
           count(*) OVER (PARTITION BY f.file_path) AS n_match
    FROM (SELECT DISTINCT file_path FROM pressure_lines) f
    JOIN named n
      ON f.file_path LIKE replace(replace(replace(n.path_glob, '\', '\\'), '_', '\_'), '*', '%') ESCAPE '\'
),
tokens AS (
    SELECT l.station, l.file_path, l.line_no, l.received_at, m.layout, m.fields, m.missing_marker,
           regexp_extract_all(regexp_replace(l.line, '^' || chr(65279), ''), '\S+') AS toks
    FROM pressure_lines l
    JOIN matches m ON m.file_path = l.file_path AND m.n_match = 1
),
fields AS (
    SELECT station, file_path, line_no, received_at, layout,
           CASE WHEN list_position(fields, 'year') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'year')] END AS "year",
           CASE WHEN list_position(fields, 'month') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'month')] END AS "month",
           CASE WHEN list_position(fields, 'day') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'day')] END AS "day",
           CASE WHEN list_position(fields, 'pressure_morn') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'pressure_morn')] END AS pressure_morn,
           CASE WHEN list_position(fields, 'temp_morn') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temp_morn')] END AS temp_morn,
           CASE WHEN list_position(fields, 'pressure_reduced_morn') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'pressure_reduced_morn')] END AS pressure_reduced_morn,
           CASE WHEN list_position(fields, 'pressure_noon') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'pressure_noon')] END AS pressure_noon,
           CASE WHEN list_position(fields, 'temp_noon') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temp_noon')] END AS temp_noon,
           CASE WHEN list_position(fields, 'pressure_reduced_noon') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'pressure_reduced_noon')] END AS pressure_reduced_noon,
           CASE WHEN list_position(fields, 'pressure_even') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'pressure_even')] END AS pressure_even,
           CASE WHEN list_position(fields, 'temp_even') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'temp_even')] END AS temp_even,
           CASE WHEN list_position(fields, 'pressure_reduced_even') IS NULL THEN missing_marker ELSE toks[list_position(fields, 'pressure_reduced_even')] END AS pressure_reduced_even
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
       pressure_morn, temp_morn, pressure_reduced_morn, pressure_noon, temp_noon, pressure_reduced_noon,
       pressure_even, temp_even, pressure_reduced_even,
       CASE WHEN ymd[1] BETWEEN 1 AND 9999 AND ymd[2] BETWEEN 1 AND 12 AND ymd[3] >= 1
                 AND ymd[3] <= day(last_day(make_date(ymd[1], least(greatest(ymd[2], 1), 12), 1)))
            THEN make_date(ymd[1], ymd[2], ymd[3]) END AS obs_date,
       layout, received_at
FROM parts
