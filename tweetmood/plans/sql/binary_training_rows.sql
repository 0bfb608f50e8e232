-- The SVM's training rows: valid, non-neutral, label 0 or 1.
SELECT id, CASE WHEN polarity = 4 THEN 1 ELSE 0 END AS label, text
FROM train_tweets
WHERE polarity IN (0, 4) AND text IS NOT NULL
