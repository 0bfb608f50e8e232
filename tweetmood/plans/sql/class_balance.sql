-- Rows, valid rows and share per table and polarity code.
WITH both_tables AS (
  SELECT 'train_tweets' AS table_name, polarity, text FROM train_tweets
  UNION ALL
  SELECT 'test_tweets' AS table_name, polarity, text FROM test_tweets
), counted AS (
  SELECT table_name, polarity, count(*) AS rows,
         count(*) FILTER (WHERE polarity IN (0, 2, 4) AND text IS NOT NULL) AS valid_rows
  FROM both_tables GROUP BY table_name, polarity
)
SELECT table_name, polarity, rows, valid_rows,
       rows / sum(rows) OVER (PARTITION BY table_name) AS share
FROM counted
