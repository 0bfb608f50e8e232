"""Reports on who talks about movies, what they say, and what else they may like.

Tweets are aggregated before anything is joined or ranked, so an author, a
movie or a term with a large share of all tweets is no single task's load.
Each function takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tweetmood.operators import corpus, geo
from tweetmood.plans.common import Inputs, share
from tweetmood.plans.scoring import svm_sentiments
from tweetmood.store import written

TOP_TERMS = 10
TOP_MOVIES = 5
#: Pairs of movies whose closeness is broadcast; more are joined with a shuffle.
BROADCAST_PAIRS = 500_000
#: Authors whose recommendations one task works out, so that their scores fit its memory.
AUTHORS_PER_TASK = 4_000
#: The share of a person's influence that comes from those who mention them.
DAMPING = 0.85
#: Influence is settled once no one's changes by more than this share of it.
SETTLED = 1e-9
#: Steps between two written states.
STEPS = 6

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def movie_talking_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten terms that most set a movie's tweets apart from those on all other movies.

    Terms are ranked by the log-likelihood ratio of the tweets with and
    without them, here and elsewhere.
    """
    inputs = Inputs(spark, tables_dir)
    lines = inputs.tokens(corpus.accepted_lines(inputs.tables.tweet_lines())).select("moviename", F.array_distinct("tokens").alias("terms"))
    # The row without a term counts the movie's tweets.
    counts = written(
        lines.select("moviename", F.explode(F.array_append("terms", F.lit(None))).alias("term")).groupBy("moviename", "term").agg(F.count(F.lit(1)).alias("tweets")),
        "term_counts")
    movies = counts.where("term is null").select("moviename", F.col("tweets").alias("here"))
    total = movies.agg(F.sum("here")).first()[0] or 0

    by_term = counts.where("term is not null").withColumn("everywhere", F.sum("tweets").over(Window.partitionBy("term")))
    known = by_term.join(movies, "moviename").select(
        "moviename", "term", "tweets", (F.col("everywhere") - F.col("tweets")).alias("other_tweets"), "here", (F.lit(total) - F.col("here")).alias("elsewhere"))
    known = known.where(share("tweets", "here") > share("other_tweets", "elsewhere"))

    having = F.col("tweets") + F.col("other_tweets")

    def part(n, side, group):
        return F.when(n > 0, n * F.ln(n / (side * (group / F.lit(float(total)))))).otherwise(0.0)

    here, elsewhere, lacking = F.col("here"), F.col("elsewhere"), F.lit(total) - having
    score = 2 * (
        part(F.col("tweets"), here, having) + part(F.col("other_tweets"), elsewhere, having)
        + part(here - F.col("tweets"), here, lacking) + part(elsewhere - F.col("other_tweets"), elsewhere, lacking))
    order = Window.partitionBy("moviename").orderBy(F.desc(F.round("score", 6)), "term")
    ranked = known.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_TERMS)
    return ranked.select("moviename", "rank", "term", "tweets", "other_tweets", "score")


def city_movie_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A movie's positive share in each city against all other cities, with the z-score of the difference.

    Differently written directories of one city count together.
    """
    inputs = Inputs(spark, tables_dir)
    docs = svm_sentiments(inputs, "cityname", "moviename")
    own = docs.groupBy(geo.city_key_of(F.col("cityname")).alias("city_key"), "moviename").agg(
        F.count_if(F.col("sentiment") == "pos").alias("pos"), F.count(F.lit(1)).alias("total"))
    movie = Window.partitionBy("moviename")
    both = own.withColumn("all_pos", F.sum("pos").over(movie)).withColumn("all_total", F.sum("total").over(movie))
    compared = both.withColumn("other_pos", F.col("all_pos") - F.col("pos")).withColumn("other_total", F.col("all_total") - F.col("total")).where("other_total > 0")
    p = share("all_pos", "all_total")
    spread = F.sqrt(p * (1 - p) * (1 / F.col("total") + 1 / F.col("other_total")))
    difference = share("pos", "total") - share("other_pos", "other_total")
    located = geo.with_location(compared, "city_key", geo.city_geo_map(inputs.tables.geo_lines()))
    return located.select(
        "city_key", "moviename", "location", "pos", "total", "other_pos", "other_total", difference.alias("difference"),
        F.when((F.col("all_pos") > 0) & (F.col("all_pos") < F.col("all_total")), difference / spread).alias("z"))


def mentions(lines: DataFrame) -> DataFrame:
    """``(handle, mentioned)``: who names whom after an '@', once each; null where an author names no one else."""
    handle = F.translate("user", _UPPER, _LOWER)
    names = F.array_distinct(F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("@([a-z0-9_]+)"), F.lit(1)))
    others = F.array_append(F.array_remove(names, handle), F.lit(None))
    return lines.where("user != ''").select(handle.alias("handle"), F.explode(others).alias("mentioned")).distinct()


def influence(links: DataFrame) -> DataFrame:
    """Everyone in ``links`` (as :func:`mentions` gives them) with how influential those are who mention them.

    Each person passes most of their influence on to the people they mention,
    in equal parts; the rest, and that of people who mention no one, goes to
    all alike.  So everybody's weight is 1 and what others pass on, and their
    influence is their share of all weights.  Steps repeat until no weight
    changes; every few are written, so a lost executor costs no more than these.
    """
    links = written(links, "mentions")
    named = links.where("mentioned is not null")
    roles = links.select("handle", F.col("mentioned").isNotNull().cast("long").alias("gives"), F.lit(0).cast("long").alias("gets")).unionAll(
        named.select("mentioned", F.lit(0).cast("long"), F.lit(1).cast("long")))
    people = written(roles.groupBy("handle").agg(F.sum("gets").alias("mentioned_by"), F.sum("gives").alias("mentions")), "people")
    size = people.count()
    if not size:
        return people.withColumn("influence", F.lit(0.0))

    named = written(named.join(people, "handle").select("handle", "mentioned", (DAMPING / F.col("mentions")).alias("part")), "mention_parts")

    def pass_on(weights: DataFrame) -> DataFrame:
        """Each mentioned person's next weight; that of all others is 1."""
        given = named.join(weights, "handle", "left").select(F.col("mentioned").alias("handle"), (F.col("part") * F.coalesce("weight", F.lit(1.0))).alias("given"))
        return given.groupBy("handle").agg((1 + F.sum("given")).alias("weight"))

    state, total, change = people.withColumn("weight", F.lit(1.0)), 0.0, 1.0
    while change > SETTLED:
        weights = state.select("handle", "weight")
        for _ in range(STEPS):
            weights = pass_on(weights)
        weight, seen = F.coalesce("weight", F.lit(1.0)), Observation()
        stepped = state.withColumnRenamed("weight", "before").join(weights, "handle", "left").select(
            "handle", "mentioned_by", "mentions", weight.alias("weight"), (F.abs(weight - F.col("before")) / weight).alias("change"))
        stepped = stepped.observe(
            seen, F.sum("weight").alias("total"), F.sum(F.when(F.col("mentions") > 0, F.col("weight")).otherwise(0.0)).alias("passed"), F.max("change").alias("change"))
        state = written(stepped, "influence").drop("change")
        total, change = seen.get["total"], seen.get["change"]
        # All weights together are the number of people and what is passed on; scaling to that saves most steps.
        if change > SETTLED:
            state = state.withColumn("weight", F.col("weight") * (size / (total - DAMPING * seen.get["passed"])))
    return state.select("handle", "mentioned_by", "mentions", (F.col("weight") / total).alias("influence"))


def author_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who drives the conversation: people ranked by who mentions them, influential people counting more."""
    return influence(mentions(corpus.accepted_lines(Inputs(spark, tables_dir).tables.tweet_lines(), {"user": "string"})))


def movie_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to five movies for each author that they have not tweeted about, but people with the same favorites like.

    Two movies are close if many of those who like one like both.  Authors are
    spread over partitions once, and all that follows for an author happens there.
    No author's rows, however many, exceed one for each movie.
    """
    inputs = Inputs(spark, tables_dir)
    lines = corpus.accepted_lines(inputs.tables.tweet_lines(), {"user": "string"}).where("user != '' and moviename != ''")
    docs = svm_sentiments(inputs, "user", "moviename", lines=lines)
    lean = F.sum(F.when(F.col("sentiment") == "pos", 1).otherwise(-1))
    opinions = docs.groupBy(F.col("user").alias("author"), "moviename").agg(lean.alias("lean"))
    liked = F.when(F.col("lean") > 0, F.col("moviename"))
    authors = written(
        opinions.groupBy("author").agg(F.collect_set(liked).alias("likes"), F.collect_set("moviename").alias("seen")).where("size(likes) > 0"),
        "author_likes")

    pairs = authors.select("likes", F.explode("likes").alias("movie")).select("movie", F.explode("likes").alias("other"))
    pairs = written(pairs.groupBy("movie", "other").agg(F.count(F.lit(1)).alias("both")), "liked_together")
    fans = pairs.where("movie = other").select("movie", F.col("both").alias("fans"))
    close = pairs.where("movie != other").join(fans, "movie").join(fans.withColumnsRenamed({"movie": "other", "fans": "other_fans"}), "other")
    close = close.select("movie", "other", (F.col("both") / F.sqrt(F.col("fans").cast("double") * F.col("other_fans"))).alias("closeness"))
    close = F.broadcast(close) if pairs.count() <= BROADCAST_PAIRS else close.hint("merge")

    spread = authors.repartition(max(spark.sparkContext.defaultParallelism, authors.count() // AUTHORS_PER_TASK), "author")
    near = spread.select("author", "seen", F.explode("likes").alias("movie")).join(close, "movie").where(~F.array_contains("seen", F.col("other")))
    scores = near.groupBy("author", F.col("other").alias("moviename")).agg(F.sum("closeness").alias("score"))
    order = Window.partitionBy("author").orderBy(F.desc(F.round("score", 9)), "moviename")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_MOVIES)
    return ranked.select("author", "rank", "moviename", "score")
