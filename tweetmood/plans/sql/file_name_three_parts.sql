-- Files three levels deep, flagged when their name has three '-' parts.
WITH paths AS (SELECT DISTINCT path FROM tweet_lines WHERE len(string_split(path, '/')) = 3),
named AS (SELECT path, string_split(path, '/')[-1] AS file_name FROM paths)
SELECT path, file_name,
       CASE WHEN regexp_replace(file_name, '-+$', '') = '' THEN false
            ELSE len(string_split(regexp_replace(file_name, '-+$', ''), '-')) = 3 END AS passes
FROM named
