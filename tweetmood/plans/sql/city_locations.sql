-- Each readable corpus city with its coordinates and accepted line count.
WITH files AS (
  SELECT path, count(*) AS n_lines,
         len(string_split(path, '/')) AS depth,
         string_split(path, '/')[-1] AS file_name
  FROM tweet_lines GROUP BY path
), named AS (
  SELECT *, CASE WHEN depth = 3 THEN string_split(path, '/')[1] END AS city,
            CASE WHEN depth = 3 THEN string_split(path, '/')[2] END AS genre,
            string_split(file_name, '-')[1] AS head
  FROM files
), movies AS (
  SELECT *, CASE WHEN length(head) >= 4 THEN
              regexp_replace(replace(regexp_replace(replace(left(head, length(head) - 4), '_', ' '),
                '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '#', ' '), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            END AS movie
  FROM named
), classified AS (
  SELECT *, CASE WHEN depth <> 3 THEN 'depth'
                 WHEN starts_with(file_name, '_') OR starts_with(file_name, '.') THEN 'hidden'
                 WHEN movie IS NULL THEN 'movie_name' END AS reject_reason
  FROM movies
), readable AS (
  SELECT l.path, l.line_no, l.line, l.modified, j.city AS cityname, j.genre, j.movie AS moviename
  FROM tweet_lines l JOIN classified j ON j.path = l.path AND j.reject_reason IS NULL
), typed AS (
  SELECT *, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS body FROM readable
), checked AS (
  SELECT *, starts_with(body, '{') AND coalesce(json_valid(body), false) AS is_object FROM typed
), fields AS (
  SELECT *, CASE WHEN is_object THEN json_type(body, '$.text') END AS text_type,
            CASE WHEN is_object THEN json_type(body, '$.datetime') END AS time_type
  FROM checked
), parsed AS (
  SELECT path, line_no, line, modified, cityname, genre, moviename,
    CASE WHEN regexp_full_match(line, '[ \t\n\x0B\f\r]*') THEN 'blank'
         WHEN NOT is_object THEN 'not_json'
         WHEN text_type IS NULL THEN 'no_text'
         WHEN text_type = 'NULL' THEN 'null_text'
         WHEN text_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_text'
         WHEN time_type IS NULL THEN 'no_datetime'
         WHEN time_type NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL') THEN 'bad_datetime'
    END AS reason,
    CASE WHEN is_object THEN json_extract_string(body, '$.text') END AS text,
    CASE WHEN is_object THEN json_extract_string(body, '$.datetime') END AS time
  FROM fields
), cand AS (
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
), geo_map AS (
  SELECT city_key, arg_max(location, line_no) AS location FROM keyed WHERE skip_reason IS NULL GROUP BY city_key
), cities AS (SELECT DISTINCT city AS cityname FROM classified WHERE reject_reason IS NULL),
counts AS (SELECT cityname, count(*) AS n_lines FROM parsed WHERE reason IS NULL GROUP BY cityname),
fallback AS (
  SELECT coalesce((SELECT location FROM geo_map WHERE city_key = 'default'), '41.8781136000,-87.6297982000') AS location
)
SELECT c.cityname,
       lower(regexp_replace(c.cityname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city_key,
       coalesce(g.location, f.location) AS location,
       g.city_key IS NULL AS is_default,
       coalesce(n.n_lines, 0)::BIGINT AS n_lines
FROM cities c CROSS JOIN fallback f
LEFT JOIN geo_map g ON g.city_key = lower(regexp_replace(c.cityname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))
LEFT JOIN counts n ON n.cityname = c.cityname
