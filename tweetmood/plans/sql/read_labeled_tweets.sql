-- Every training row with its reject reason.
SELECT polarity, id, date, query, "user", text,
       CASE WHEN polarity IS NULL THEN 'null_polarity'
            WHEN polarity NOT IN (0, 2, 4) THEN 'bad_polarity'
            WHEN text IS NULL THEN 'null_text' END AS reject_reason
FROM train_tweets
