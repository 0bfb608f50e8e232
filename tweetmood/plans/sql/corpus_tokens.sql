-- Each accepted tweet's cleaned tokens.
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
), sw AS (SELECT coalesce(list(DISTINCT word) FILTER (WHERE word IS NOT NULL), []::VARCHAR[]) AS words FROM stopwords)
SELECT path, line_no, list_filter(list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    replace(lower(replace(text, chr(304), 'i' || chr(775))), chr(10), ''),
    'rt[ \t\n\x0B\f\r]+', '', 'g'),
    '[ \t\n\x0B\f\r]+@[A-Za-z0-9_]+', '', 'g'),
    '@[A-Za-z0-9_]+', '', 'g'),
    '[ \t\n\x0B\f\r]+#[A-Za-z0-9_]+', '', 'g'),
    '#[A-Za-z0-9_]+', '', 'g'),
    '(?:https?|http?)://[A-Za-z0-9_/%.-]+', '', 'g'),
    '(?:https?|http?)://[A-Za-z0-9_/%.-]+[ \t\n\x0B\f\r]+', '', 'g'),
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+[ \t\n\x0B\f\r]+', '', 'g'),
    '(?:https?|http?)//[A-Za-z0-9_/%.-]+', '', 'g'), '[^A-Za-z0-9_]+'), lambda t: regexp_full_match(t, '[a-zA-Z]+')), lambda t: NOT list_contains(sw.words, t)) AS tokens
FROM parsed, sw WHERE reason IS NULL
