"""tweetmood: sentiment analysis of short social posts on Spark.

The package cleans and tokenizes tweet text, hashes it into term-frequency
features, trains a linear SVM and a multinomial Naive Bayes classifier,
scores a ``city/genre/movie-file`` corpus of JSON tweet lines, attaches city
coordinates and writes one document per tweet to a search index or to files.

Sub-packages:

* ``functions`` -- Column -> Column building blocks (text cleaning, hashing,
  tweet-time parsing, corpus path parsing).
* ``sources``   -- readers for labeled tweets, stop words, the geo file and
  the corpus, and the writers for the search index and bulk files.
* ``operators`` -- DataFrame -> DataFrame steps: features, the SVM and Naive
  Bayes models, linear scoring, evaluation, geo lookup, corpus parsing and
  sketches.
* ``plans``     -- end-to-end jobs and reports built from the operators.
* ``streaming`` -- Structured Streaming versions of the scoring job.
"""

HASH_BUCKETS = 1 << 20
