"""Audience and catalog analytics over the warehouse tables.

Heavy inputs are aggregated to one row per account, (movie, month) or similar
before they meet a dimension table where that leaves far fewer rows; elsewhere
they are streamed past it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import display_name, epoch_month, epoch_year, genre_set, release_year
from marquee.operators.effects import item_effects
from marquee.operators.fields import filter_adults
from marquee.operators.joins import lookup_title, pair_with_few
from marquee.operators.latest import latest_per_key, nulls_least
from marquee.operators.ranking import top_k, top_k_per_group
from marquee.operators.sessions import gap_sessions
from marquee.operators.similarity import cooccurrence_products
from marquee.plans import reports as R
from marquee.session import shared_dir
from marquee.sources.warehouse import Warehouse, read_table

SECONDS_PER_DAY = 86400


def _rated(ratings: DataFrame) -> DataFrame:
    """Rows with a movie id and a rating: the rows that count towards means."""
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def _timed(ratings: DataFrame) -> DataFrame:
    """Rows with a usable rating time (not null, not 0)."""
    return ratings.where(F.col("ts").isNotNull() & (F.col("ts") != 0))


def movie_genre_sets(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)``: the distinct trimmed, non-empty genres over all rows of each movie."""
    return movies.select("movie_id", F.explode(genre_set("genres")).alias("genre")).distinct()


# --- rankings within groups ----------------------------------------------------

def best_rated_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10, min_ratings: int = 40) -> DataFrame:
    """The k best-rated movies of each genre among movies with enough ratings."""
    stats = R.movie_rating_stats(ratings).where(F.col("n_ratings") >= min_ratings)
    ranked = top_k_per_group(stats.join(movie_genre_sets(movies), "movie_id"), ["genre"],
                             "avg_rating", "movie_id", k)
    return ranked.select("genre", "rank", "movie_id", "avg_rating", "n_ratings")


def top_rated_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-rated movies of every genre, among movies with at least 40 ratings."""
    w = Warehouse(spark, data_dir)
    return best_rated_per_genre(w.ratings, w.movies)


def segment_movie_totals(ratings: DataFrame, segments: DataFrame, keys: list[str]) -> DataFrame:
    """Count and sum of the ratings of each movie by the users of each segment.

    Repeated users rows multiply their account's ratings.  Ratings meet the
    users as they are: nearly every account and movie has a single one, so sums
    per pair would hold as many rows and take their memory.
    """
    return (pair_with_few(_rated(ratings).select("user_id", "movie_id", "rating"), segments, "user_id").groupBy(*keys, "movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating")))


def most_rated_in_segments(ratings: DataFrame, users: DataFrame, occupations: DataFrame, k: int = 10) -> DataFrame:
    """The k most-rated movies of each occupation and age band of adult users."""
    counts = segment_movie_totals(ratings, R.adult_segments(users, occupations), ["occupation", "age_band"]).drop("sum_rating")
    return top_k_per_group(counts, ["occupation", "age_band"], "n_ratings", "movie_id", k).select(
        "occupation", "age_band", "rank", "movie_id", "n_ratings")


def most_rated_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most-rated movies of every occupation and age band of adult users."""
    w = Warehouse(spark, data_dir)
    return most_rated_in_segments(w.ratings, w.users, w.occupations)


def best_rated_in_segments(ratings: DataFrame, users: DataFrame, occupations: DataFrame, k: int = 10,
                           min_ratings: int = 20) -> DataFrame:
    """The k best-rated movies of each occupation and age band of adult users,
    among movies with at least ``min_ratings`` pairings in the segment.

    Pairings as in the segment reports (adult users rows, repeats multiply).
    """
    stats = (segment_movie_totals(ratings, R.adult_segments(users, occupations), ["occupation", "age_band"])
             .where(F.col("n_ratings") >= min_ratings)
             .withColumn("avg_rating", F.col("sum_rating") / F.col("n_ratings")))
    return top_k_per_group(stats, ["occupation", "age_band"], "avg_rating", "movie_id", k).select(
        "occupation", "age_band", "rank", "movie_id", "avg_rating", "n_ratings")


def top_rated_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best-rated movies of every adult segment, among movies with 20 ratings in it."""
    w = Warehouse(spark, data_dir)
    return best_rated_in_segments(w.ratings, w.users, w.occupations)


def segment_lift_in_segments(ratings: DataFrame, users: DataFrame, occupations: DataFrame, k: int = 10,
                             min_ratings: int = 10) -> DataFrame:
    """The k movies of each occupation and age band whose share of the segment's
    ratings most exceeds their share of all adult ratings.

    Counts run over the same pairings as the segment reports (adult users
    rows, repeats multiply).  ``lift`` = segment share / overall share; a
    movie needs ``min_ratings`` pairings in the segment to rank.  Within one
    segment lift orders as n_ratings / movie total, so ranks use that exact
    quotient of counts.
    """
    counts = segment_movie_totals(ratings, R.adult_segments(users, occupations), ["occupation", "age_band"]).drop("sum_rating")
    seg_totals = (counts.groupBy("occupation", "age_band").agg(F.sum("n_ratings").alias("segment_total"))
                  .select(F.col("occupation").alias("_occ"), F.col("age_band").alias("_band"), "segment_total"))
    movie_totals = counts.groupBy("movie_id").agg(F.sum("n_ratings").alias("movie_total"))
    total = counts.select(F.sum("n_ratings")).scalar()
    same_segment = F.col("occupation").eqNullSafe(F.col("_occ")) & F.col("age_band").eqNullSafe(F.col("_band"))
    scored = (counts.where(F.col("n_ratings") >= min_ratings)
              .join(seg_totals.hint("shuffle_hash"), same_segment).drop("_occ", "_band")
              .join(movie_totals.hint("shuffle_hash"), "movie_id")
              .withColumn("segment_share", F.col("n_ratings") / F.col("segment_total"))
              .withColumn("overall_share", F.col("movie_total") / total)
              .withColumn("lift", F.col("segment_share") / F.col("overall_share"))
              .withColumn("_within", F.col("n_ratings") / F.col("movie_total")))
    return top_k_per_group(scored, ["occupation", "age_band"], "_within", "movie_id", k).select(
        "occupation", "age_band", "rank", "movie_id", "n_ratings", "segment_share", "overall_share", "lift")


def segment_movie_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten movies per adult segment that the segment rates far more often than all adults do."""
    w = Warehouse(spark, data_dir)
    return segment_lift_in_segments(w.ratings, w.users, w.occupations)


def lifted_genres(stats: DataFrame) -> DataFrame:
    """The genres with a larger share of a segment's genre ratings than of all segments', by ``lift``, the quotient of both shares.

    ``stats`` has one row per segment and genre with ``n_ratings``; all else
    works on these few rows.  Shares and lifts are compared as exact fractions of counts.
    """
    sums = {"_segment": ["occupation", "age_band"], "_genre": ["genre"], "_all": []}
    for name, keys in sums.items():
        stats = stats.withColumn(name, F.sum("n_ratings").over(Window.partitionBy(*keys)))
    times = lambda a, b: a.cast("decimal(19,0)") * b.cast("decimal(19,0)")
    above = stats.where(times(F.col("n_ratings"), F.col("_all")) > times(F.col("_segment"), F.col("_genre")))
    share, overall = F.col("n_ratings") / F.col("_segment"), F.col("_genre") / F.col("_all")
    row = F.struct("genre", "n_ratings", share.alias("share"), overall.alias("overall_share"), (share / overall).alias("lift"), "_genre")

    def by_lift(a, b):
        left, right = times(a["n_ratings"], b["_genre"]), times(b["n_ratings"], a["_genre"])
        return F.when(left > right, -1).when(left < right, 1).when(a["genre"] < b["genre"], -1).otherwise(1)

    ranked = above.groupBy("occupation", "age_band").agg(F.array_sort(F.collect_list(row), by_lift).alias("rows"))
    return ranked.select("occupation", "age_band", F.posexplode("rows").alias("at", "row")).select(
        "occupation", "age_band", (F.col("at") + 1).alias("rank"), "row.genre", "row.n_ratings", "row.share", "row.overall_share", "row.lift")


def segment_genre_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres that each adult segment rates more often than all adults do."""
    w = Warehouse(spark, data_dir)
    return lifted_genres(R.segment_genre_stats(w.ratings, w.users, w.movies, w.occupations).select("occupation", "age_band", "genre", "n_ratings"))


def audience_profiles(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Who rates each movie: adult pairings per movie, gender and age band.

    Pairings as in the segment reports (adult users rows, repeats multiply);
    gender is trimmed and upper-cased, a null gender its own group.  Each
    row has the group's rating count, its mean rating and its share of the
    movie's adult pairings.  The per-movie share is a window over at most a
    few groups per movie.
    """
    groups = R.adult_segments(users, occupations, extra=[F.upper(F.trim("gender")).alias("gender")])
    counts = segment_movie_totals(ratings, groups, ["gender", "age_band"])
    movie_total = F.sum("n_ratings").over(Window.partitionBy("movie_id"))
    return counts.select("movie_id", "gender", "age_band", "n_ratings",
                         (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"),
                         (F.col("n_ratings") / movie_total).alias("share"))


def movie_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's adult ratings split by gender and age band, with mean and share."""
    w = Warehouse(spark, data_dir)
    return audience_profiles(w.ratings, w.users, w.occupations)


def gender_genre_preferences(ratings: DataFrame, users: DataFrame, movies: DataFrame, k: int = 5) -> DataFrame:
    """The k best-rated genres of each gender of adult users (gender trimmed and upper-cased)."""
    genders = (filter_adults(users)
               .select("user_id", F.upper(F.trim("gender")).alias("gender")))
    stats = R.genre_stats_by(R.user_genre_totals(ratings, movies), genders, ["gender"])
    return R.top_genres(stats, ["gender"], "avg_rating", k).select("gender", "top_genres")


def genre_preferences_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best-rated genres of each gender of adult users."""
    w = Warehouse(spark, data_dir)
    return gender_genre_preferences(w.ratings, w.users, w.movies)


# --- distributions and summaries ------------------------------------------------

def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Ratings of each value per movie, with the value's share of the movie's ratings."""
    counts = _rated(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy("movie_id"))
    return counts.withColumn("share", F.col("n_ratings") / total)


def rating_polarization(ratings: DataFrame, min_ratings: int = 40) -> DataFrame:
    """How divided each movie's audience is.

    Over the counted ratings of movies with at least ``min_ratings`` of
    them: mean, sample standard deviation, the shares of low (1 to 2 stars)
    and high (4 to 5 stars) ratings, and ``polarization`` = twice the
    smaller of the two shares, which is 1 when half the ratings are low and
    half high and 0 when either side is empty.  One aggregation per movie,
    combined map-side.
    """
    r = F.col("rating")
    stats = (_rated(ratings).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg(r).alias("avg_rating"),
                  F.stddev_samp(r).alias("stddev_rating"),
                  F.count_if(r.between(1, 2)).alias("_low"), F.count_if(r.between(4, 5)).alias("_high"))
             .where(F.col("n_ratings") >= min_ratings))
    low, high = F.col("_low") / F.col("n_ratings"), F.col("_high") / F.col("n_ratings")
    return stats.select("movie_id", "n_ratings", "avg_rating", "stddev_rating", low.alias("share_low"),
                        high.alias("share_high"), (2 * F.least(low, high)).alias("polarization"))


def movie_rating_polarization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each well-rated movie's ratings between low and high stars, to find divisive titles."""
    return rating_polarization(read_table(spark, data_dir, "ratings"))


def rating_histogram_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of each star value per movie, with its share of the movie's ratings."""
    return rating_histogram(read_table(spark, data_dir, "ratings"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per account: rows, distinct movies, mean rating, first and last rating time (ts 0 ignored)."""
    usable_ts = F.when(F.col("ts") != 0, F.col("ts"))
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"), F.min(usable_ts).alias("first_ts"), F.max(usable_ts).alias("last_ts"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: ratings, distinct movies, mean score, first and last rating time."""
    return user_activity(read_table(spark, data_dir, "ratings"))


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and mean rating per UTC year of rating and genre."""
    per_movie_year = (_timed(_rated(ratings)).groupBy("movie_id", epoch_year("ts").alias("year"))
                      .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return (per_movie_year.join(movie_genre_sets(movies), "movie_id")
            .groupBy("year", "genre").agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
            .select("year", "genre", "n_ratings", (F.col("s") / F.col("n_ratings")).alias("avg_rating")))


def genre_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per genre and calendar year of rating."""
    w = Warehouse(spark, data_dir)
    return genre_popularity(w.ratings, w.movies)


def rating_by_release_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating per release decade; a movie's year is the greatest over its catalog rows."""
    years = movies.groupBy("movie_id").agg(F.max(release_year("title")).alias("year")).where(
        F.col("year").isNotNull())
    per_movie = _rated(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return (per_movie.join(years, "movie_id")
            .groupBy((F.col("year") - F.col("year") % 10).alias("decade"))
            .agg(F.count(F.lit(1)).alias("n_movies"), F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
            .select("decade", "n_movies", "n_ratings", (F.col("s") / F.col("n_ratings")).alias("avg_rating")))


def mean_rating_by_release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating of movies grouped by the release decade in their titles."""
    w = Warehouse(spark, data_dir)
    return rating_by_release_decade(w.ratings, w.movies)


def monthly_raters(ratings: DataFrame) -> DataFrame:
    """Distinct accounts and rows per UTC month of rating."""
    return (_timed(ratings).groupBy(epoch_month("ts").alias("month"))
            .agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_ratings")))


def monthly_active_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rating accounts and ratings per calendar month."""
    return monthly_raters(read_table(spark, data_dir, "ratings"))


def rater_cohorts(ratings: DataFrame) -> DataFrame:
    """Monthly retention of rating accounts.

    Each account's cohort is the UTC month of its first rating with a usable
    time.  Per cohort and months since that month: accounts that rated in
    that month, the cohort's size, and their ratio.  Rows are first reduced
    to distinct (account, month) pairs, so the per-account window that finds
    the cohort holds at most one row per month.
    """
    months = _timed(ratings).select("user_id", epoch_month("ts").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    active = (months.withColumn("cohort_month", cohort)
              .select("cohort_month",
                      F.months_between("month", "cohort_month").cast("int").alias("months_since"))
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_active")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("cohort_size", size)
            .withColumn("retention", F.col("n_active") / F.col("cohort_size")))


def rater_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly cohort of new raters that rates again N months later."""
    return rater_cohorts(read_table(spark, data_dir, "ratings"))


def rating_cube(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Counts and means by gender, age band and occupation with every subtotal.

    ``level`` masks the dimensions kept (``g``, ``a``, ``o``) and rolled up
    (``-``), so a rolled-up null differs from a real null value.  Ratings are
    summed per account first; the cube then expands only those totals.
    """
    per_user = _rated(ratings).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    segments = R.adult_segments(users, occupations, extra=["gender"])
    level = F.concat(*[F.when(F.grouping(c) == 1, F.lit("-")).otherwise(F.lit(m))
                       for c, m in [("gender", "g"), ("age_band", "a"), ("occupation", "o")]])
    return (per_user.join(segments, "user_id")
            .cube("gender", "age_band", "occupation")
            .agg(level.alias("level"), F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
            .select("level", "gender", "age_band", "occupation", "n_ratings",
                    (F.col("s") / F.col("n_ratings")).alias("avg_rating")))


def segment_rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating counts and means by gender, age band and occupation, every subtotal included."""
    w = Warehouse(spark, data_dir)
    return rating_cube(w.ratings, w.users, w.occupations)


def damped_ranking(ratings: DataFrame, movies: DataFrame, k: int = 20, m: int = 40) -> DataFrame:
    """The k best movies by (v*R + m*C) / (v + m), C the mean of all counted ratings."""
    stats = R.movie_rating_stats(ratings)
    overall = _rated(ratings).select(F.sum("rating") / F.count(F.lit(1))).scalar()
    v, r = F.col("n_ratings"), F.col("avg_rating")
    scored = stats.withColumn("score", (v * r + F.lit(m) * overall) / (v + F.lit(m)))
    best = top_k(scored, "score", "movie_id", k)
    return lookup_title(best, movies).select("movie_id", "title", "n_ratings", "avg_rating", "score")


def weighted_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty best movies by a mean damped towards the global mean for few ratings."""
    w = Warehouse(spark, data_dir)
    return damped_ranking(w.ratings, w.movies)


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Ratings and mean per movie and UTC month, with the movie's running count."""
    monthly = (_timed(_rated(ratings)).groupBy("movie_id", epoch_month("ts").alias("month"))
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    running = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cum_ratings", F.sum("n_ratings").over(running))


def movie_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly ratings and mean rating of every movie, to follow its reception."""
    return monthly_trend(read_table(spark, data_dir, "ratings"))


SESSION_GAP_SECONDS = 1800


def rating_sessions(ratings: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each account's ratings split into sessions at gaps over ``gap`` seconds."""
    s = gap_sessions(_timed(ratings).select("user_id", "ts", "movie_id"), "user_id", "ts", gap,
                     SECONDS_PER_DAY, "movie_id")
    return s.select("user_id", "session_start", "session_end", F.col("n_rows").alias("n_ratings"),
                    F.col("n_items").alias("n_movies"))


def user_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's ratings cut into sessions at gaps of more than 30 minutes."""
    return rating_sessions(read_table(spark, data_dir, "ratings"))


VALID_STARS = [1.0, 2.0, 3.0, 4.0, 5.0]


def centered_ratings(ratings: DataFrame) -> DataFrame:
    """Current ratings of 1 to 5 stars minus the account's mean current rating.

    After collapsing to current ratings an account has at most one row per
    movie, so the per-account window is bounded by the catalog size.
    """
    current = latest_per_key(ratings.where(F.col("movie_id").isNotNull()), ["user_id", "movie_id"],
                             nulls_least("ts", "rating"), ["rating"])
    kept = current.where(F.col("rating").isin(VALID_STARS))
    mean = F.avg("rating").over(Window.partitionBy("user_id"))
    return (kept.withColumn("user_mean", mean)
            .select("user_id", "movie_id", "rating", "user_mean",
                    (F.col("rating") - F.col("user_mean")).alias("centered")))


def user_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ratings minus the account's mean, the input of similarity work."""
    return centered_ratings(read_table(spark, data_dir, "ratings"))


def rating_bias(ratings: DataFrame) -> DataFrame:
    """How harsh or generous each account rates compared with everyone else.

    Over current 1 to 5 star ratings: for each of an account's movies that
    some other account also rated, its rating minus the mean of the other
    accounts' ratings of the movie (the movie's totals less this rating).
    Per account: those pairs, its mean rating over them and the mean
    difference, ``bias``.  Movie totals are one aggregation; each pair meets
    its movie's totals in one join.
    """
    current = centered_ratings(ratings).select("user_id", "movie_id", "rating")
    movie_totals = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    others_mean = (F.col("_s") - F.col("rating")) / (F.col("_n") - 1)
    return (current.join(movie_totals, "movie_id").where(F.col("_n") > 1)
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.avg(F.col("rating") - others_mean).alias("bias")))


def account_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the mean gap between its ratings and other accounts' means of the same movies."""
    return rating_bias(read_table(spark, data_dir, "ratings"))


def genre_affinities(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """How much each account likes each genre relative to its own scale.

    Over the account's current 1 to 5 star ratings: per genre of the rated
    movies (distinct trimmed names over all catalog rows of the movie), the
    number of ratings, their mean, the account's mean over all its current
    ratings, and ``affinity`` = genre mean minus account mean.  A rating of a
    movie without catalog genres counts only towards the account mean.
    """
    centered = centered_ratings(ratings).select("user_id", "movie_id", "rating", "user_mean")
    return (centered.join(movie_genre_sets(movies), "movie_id")
            .groupBy("user_id", "genre")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.max("user_mean").alias("user_mean"))
            .withColumn("affinity", F.col("avg_rating") - F.col("user_mean")))


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and genre, how far the account's genre mean sits from its overall mean."""
    w = Warehouse(spark, data_dir)
    return genre_affinities(w.ratings, w.movies)


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Catalog movies carrying both genres of each pair (genre_a < genre_b)."""
    sets = movies.groupBy("movie_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(genre_set("genres"))))).alias("g"))
    pairs = F.flatten(F.transform("g", lambda a, i: F.transform(
        F.slice("g", i + 2, F.greatest(F.size("g") - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    return (sets.select(F.explode(pairs).alias("p"))
            .groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("n_movies")))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many catalog movies carry each pair of genres."""
    return genre_pairs(read_table(spark, data_dir, "movies"))


def titles_parsed(movies: DataFrame) -> DataFrame:
    """Display name (year removed, trailing article moved to the front) and release year."""
    return movies.select("movie_id", "title", display_name("title").alias("name"), release_year("title").alias("year"))


def parse_movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles split into display name and release year."""
    return titles_parsed(read_table(spark, data_dir, "movies"))




def similar_movies_of(ratings: DataFrame, k: int = 10, min_common: int = 5, guest: int = 1) -> DataFrame:
    """For each movie, the k most similar movies by cosine similarity of user-centered ratings.

    Vectors are indexed by account (the shared guest account left out); a
    pair needs at least ``min_common`` common accounts, and norms run over
    all of a movie's accounts.  Ratings are brought together by account first, which
    serves the current ratings, the means and the lists of movies alike.
    """
    centered = centered_ratings(ratings.where(F.col("user_id") != guest).repartition("user_id"))
    pairs = cooccurrence_products(centered, "user_id", "movie_id", "rating", base="user_mean", nearest=k, min_common=min_common,
                                  n_rows=ratings.count())
    scored = pairs.where("norm_a > 0 and norm_b > 0").select(
        "item_a", "item_b", (F.col("dot") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"), "n_common")
    both_ways = scored.select(F.col("item_a").alias("movie_id"), F.col("item_b").alias("similar_id"),
                              "similarity", "n_common").unionByName(
        scored.select(F.col("item_b").alias("movie_id"), F.col("item_a").alias("similar_id"),
                      "similarity", "n_common"))
    return top_k_per_group(both_ways, ["movie_id"], "similarity", "similar_id", k).select(
        "movie_id", "rank", "similar_id", "similarity", "n_common")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most similar movies of each movie by cosine of user-centered ratings."""
    return similar_movies_of(read_table(spark, data_dir, "ratings"))


LAUNCH_SECONDS = 30 * 24 * 3600


def launch_reception(ratings: DataFrame, movies: DataFrame, launch_seconds: int = LAUNCH_SECONDS) -> DataFrame:
    """Ratings and mean of each movie just after its first rating against all later ones.

    The first times are one small row per movie, so ratings are only summed by
    movie and never sorted or gathered.
    """
    timed = ratings.where("movie_id is not null and rating is not null and ts <> 0").select("movie_id", "rating", "ts")
    firsts = timed.groupBy("movie_id").agg(F.min("ts").alias("first_ts"))
    launch = F.col("ts") - F.col("first_ts") < launch_seconds
    parts = pair_with_few(timed, firsts, "movie_id").groupBy("movie_id", "first_ts").agg(
        F.count_if(launch).alias("n_launch"), F.avg(F.when(launch, F.col("rating"))).alias("avg_launch"),
        F.count_if(~launch).alias("n_later"), F.avg(F.when(~launch, F.col("rating"))).alias("avg_later"))
    return lookup_title(parts, movies).select("movie_id", "title", "first_ts", "n_launch", "avg_launch", "n_later", "avg_later",
                                              (F.col("avg_later") - F.col("avg_launch")).alias("change"))


def movie_launch_reception(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's reception in the 30 days after its first rating against its later one."""
    w = Warehouse(spark, data_dir)
    return launch_reception(w.ratings, w.movies)


def adjusted_scores(ratings: DataFrame, damping: float = 5.0, guest: int = 1) -> DataFrame:
    """Each movie's level after allowing for how harshly or generously its raters judge all their movies.

    Works on current ratings without the shared guest account.
    """
    pairs = centered_ratings(ratings).where(F.col("user_id") != guest).select("user_id", "movie_id", "rating").checkpoint()
    mean = pairs.agg(F.avg("rating")).first()[0]
    effects = item_effects(pairs.withColumn("above", F.col("rating") - F.lit(mean)), "above", "user_id", "movie_id", damping)
    means = pairs.groupBy("movie_id").agg(F.count("*").alias("n_raters"), F.avg("rating").alias("avg_rating"))
    return means.join(effects, "movie_id").select("movie_id", "n_raters", "avg_rating", (F.lit(mean) + F.col("effect")).alias("score"))


def rater_adjusted_movie_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie scores that allow for the harshness of each movie's raters."""
    shared_dir(spark)
    return adjusted_scores(read_table(spark, data_dir, "ratings"))
