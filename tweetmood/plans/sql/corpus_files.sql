-- One row per corpus file with names, line count and reject reason.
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
)
SELECT path, depth::INTEGER AS depth, city, genre, file_name, movie, n_lines, reject_reason FROM classified
