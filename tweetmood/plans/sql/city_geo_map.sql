-- The city lookup: trimmed lower-case key, trimmed location, last line wins.
WITH cand AS (
  SELECT line_no, line,
    CASE WHEN line = '' THEN 'empty'
         WHEN starts_with(regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '#') THEN 'comment'
         WHEN NOT contains(line, '=') THEN 'no_equals'
         WHEN regexp_replace(line, '=+$', '') = '' OR len(string_split(regexp_replace(line, '=+$', ''), '=')) <> 2 THEN 'parts'
    END AS skip_reason,
    string_split(regexp_replace(line, '=+$', ''), '=') AS parts
  FROM geo_lines
), keyed AS (
  SELECT line_no, line, skip_reason,
    CASE WHEN skip_reason IS NULL THEN lower(regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) END AS city_key,
    CASE WHEN skip_reason IS NULL THEN regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS location
  FROM cand
)
SELECT city_key, arg_max(location, line_no) AS location FROM keyed WHERE skip_reason IS NULL GROUP BY city_key
