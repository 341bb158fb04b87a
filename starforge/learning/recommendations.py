"""Top-k song recommendations without a cross join of users and songs.

A user's preferences are modeled as a mixture of distributions over songs: latent genres learned from play counts
by non-negative matrix factorization, the artists the user has played, and overall catalog popularity. A song's
score is its probability under the user's mixture.

Each distribution is ranked once, and the ``shelf`` column identifies the ranking. A user's candidates come from the
top of each ranking, to a depth that scales with its mixture weight and the number of songs they have already played,
so the cost grows with the number of plays. The catalog ranking is always read deep enough to fill the top k.

Candidates far outnumber plays, so they are scored at retrieval and shuffled as three numeric columns. The top of each
shared ranking is broadcast, and for users who need nothing deeper, only their top k of those songs are shuffled.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.joins import lookup, salted_lookup
from starforge.operators.keys import add_sequential_key, add_unique_key
from starforge.operators.ordering import add_row_number
from starforge.operators.ranking import top_per_group
from starforge.plans.music import MatchRule, filter_plays
from starforge.session import run_concurrently, get_shuffle_partitions
from starforge.storage import materialize

GENRES_WEIGHT = 0.7
OWN_ARTISTS_WEIGHT = 0.2
CATALOG_WEIGHT = 0.1

_SONG_NAME_COLS = ["title", "artist_name"]
_CATALOG_RANKING_ID = 0
_OVERSAMPLING = 3
_HEAD = 1000
_PAGE_SIZE = 32
_RANKING_ENTRY_COLS = ["song_key", "artist_name", "shares", "artist_share"]


def recommend_songs(
    events: DataFrame,
    catalog: DataFrame,
    k: int = 10,
    n_genres: int = 12,
    iterations: int = 8,
) -> DataFrame:
    """Return ``k`` unplayed songs per user with plays, as ``(user_id, position, song_id, title, artist_name, score)``.

    ``n_genres`` and ``iterations`` set the ALS rank and iteration count. A user gets fewer than ``k`` songs only
    if no more unplayed songs remain.
    """
    counts = (
        filter_plays(events, "user_id").groupBy("user_id", "song", "artist").count()
    )
    names, counts = run_concurrently(
        events.sparkSession,
        lambda: get_song_names(catalog),
        lambda: materialize(counts),
    )
    # Log-scale the play counts so that a single very active account cannot dominate.
    interest = F.log1p(F.sum("count")).alias("interest")
    user_artists = materialize(
        counts.groupBy("artist", "user_id").agg(interest, F.count("*").alias("known"))
    )
    display_songs = _get_display_songs(names)
    names = materialize(
        lookup(names, display_songs, ["song_id"], ["song_key"], "inner").select(
            "song_key", *_SONG_NAME_COLS
        )
    )
    matched_plays = salted_lookup(
        counts, names, MatchRule.TITLE_ARTIST.keys(), ["song_key"], "inner"
    )
    user_songs = materialize(matched_plays.groupBy("song_key", "user_id").agg(interest))

    is_light = F.greatest(F.col("known") + k, "artists") <= _HEAD
    users = materialize(
        _build_user_profiles(user_artists, user_songs, n_genres, iterations).withColumn(
            "is_light", is_light
        )
    )
    songs = materialize(
        _compute_song_shares(display_songs, user_songs, users, n_genres)
    )
    artist_prefs = salted_lookup(
        user_artists.dropna(),
        users,
        ["user_id"],
        ["total", "mixture", "is_light"],
        "inner",
    )
    weight = OWN_ARTISTS_WEIGHT * F.col("interest") / F.col("total")
    artist_prefs = materialize(
        artist_prefs.select(
            "user_id", "is_light", "mixture", "artist", "known", weight.alias("weight")
        )
    )

    rankings = _build_shared_rankings(songs, users, k)
    candidates = (
        _get_light_user_candidates(
            users, artist_prefs, user_songs, rankings, n_genres, k
        )
        .union(_get_heavy_user_candidates(users, artist_prefs, rankings, n_genres, k))
        .union(_get_played_artist_candidates(artist_prefs, songs, n_genres, k))
    )
    pairs = candidates.union(
        user_songs.select("user_id", "song_key", F.lit(None))
    ).groupBy("user_id", "song_key")
    pairs = pairs.agg(
        F.max("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_played")
    )
    top_k = top_per_group(
        pairs.filter(~F.col("is_played")), ["user_id"], [F.desc("score"), "song_key"], k
    )
    enriched = salted_lookup(
        materialize(top_k.drop("is_played")),
        display_songs,
        ["song_key"],
        ["song_id", *_SONG_NAME_COLS],
        "inner",
    )
    return enriched.select("user_id", "position", "song_id", *_SONG_NAME_COLS, "score")


def _sum_doubles(numbers: Column | str) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _safe_divide(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part, whole), F.lit(0.0))


def get_song_names(catalog: DataFrame) -> DataFrame:
    """Return every name variant of each recommendable song, as ``(song_id, title, artist_name, is_shown)``.

    Play events cannot distinguish releases that share a title and artist name, so the lowest id is canonical for
    each name and is displayed under it. Plays that match any of the song's other names also count toward it.
    """
    variants = materialize(
        catalog.select("song_id", *_SONG_NAME_COLS).dropna().distinct()
    )
    canonical = variants.groupBy(_SONG_NAME_COLS).agg(F.min("song_id").alias("song_id"))
    eligible = lookup(
        variants, canonical.select("song_id").distinct(), ["song_id"], how="left_semi"
    )
    return materialize(
        lookup(
            eligible,
            canonical,
            ["song_id", *_SONG_NAME_COLS],
            [F.lit(True).alias("is_shown")],
        )
    )


def _get_display_songs(names: DataFrame) -> DataFrame:
    """Return one row per song, with its display name and a numeric ``song_key`` that preserves ``song_id`` order."""
    display_songs = (
        names.filter("is_shown")
        .groupBy("song_id")
        .agg(F.min(F.struct(_SONG_NAME_COLS)).alias("name"))
    )
    return materialize(
        add_unique_key(
            display_songs.select("song_id", "name.*").orderBy("song_id"), "song_key"
        )
    )


def _build_user_profiles(
    user_artists: DataFrame, user_songs: DataFrame, n_genres: int, iterations: int
) -> DataFrame:
    """Fit ALS on user-artist interactions and return one profile per user.

    A profile holds the ``total`` interest, the counts of played ``artists`` and songs (``known``), and the
    ``mixture`` weights for the catalog and each genre.
    """
    spark = user_artists.sparkSession
    totals = user_artists.groupBy("user_id").agg(
        F.sum("interest").alias("total"), F.count("artist").alias("artists")
    )
    users, artists = run_concurrently(
        spark,
        lambda: add_sequential_key(totals, "user", ["user_id"]),
        lambda: add_sequential_key(
            user_artists.select("artist").dropna().distinct(), "item", ["artist"]
        ),
    )
    ratings = salted_lookup(
        salted_lookup(user_artists, artists, ["artist"], ["item"], "inner"),
        users,
        ["user_id"],
        ["user"],
    )
    ratings = materialize(ratings.select("user", "item", "interest"))
    if ratings.isEmpty():
        users = users.withColumn("features", F.lit(None).cast("array<float>"))
    else:
        als_params = {
            "implicitPrefs": True,
            "nonnegative": True,
            "ratingCol": "interest",
            "seed": 0,
        }
        n_blocks = math.isqrt(get_shuffle_partitions(spark))
        als = ALS(rank=n_genres, maxIter=iterations, **als_params).setNumBlocks(
            n_blocks
        )
        users = lookup(
            users,
            materialize(als.fit(ratings).userFactors),
            [("user", "id")],
            ["features"],
        )

    # Square the factors to suppress weak genre affinities, which are mostly noise.
    affinities = F.transform(
        F.coalesce("features", F.array_repeat(F.lit(0.0), n_genres)), lambda x: x * x
    )
    weights = F.transform(
        affinities,
        lambda affinity: GENRES_WEIGHT
        * _safe_divide(affinity, _sum_doubles(affinities)),
    )
    profiles = lookup(
        users,
        user_songs.groupBy("user_id").agg(F.count("*").alias("known")),
        ["user_id"],
        ["known"],
    ).fillna(0)
    mixture = F.array_prepend(weights, CATALOG_WEIGHT)
    return profiles.select(
        "user_id", "total", "artists", "known", mixture.alias("mixture")
    )


def _compute_song_shares(
    display_songs: DataFrame, user_songs: DataFrame, users: DataFrame, n_genres: int
) -> DataFrame:
    """Return each song's artist, its ``shares`` of catalog-wide and per-genre listening, and its ``artist_share``."""

    def weighted_sums(weights: Column, scale: Column) -> Column:
        return F.array(
            *[
                F.coalesce(F.sum(weights[i] * scale), F.lit(0.0))
                for i in range(1 + n_genres)
            ]
        )

    song_interest = salted_lookup(user_songs, users, ["user_id"], ["mixture"]).groupBy(
        "song_key"
    )
    song_interest = song_interest.agg(
        weighted_sums(F.col("mixture"), F.col("interest")).alias("amounts")
    )
    songs = display_songs.select("song_key", "artist_name")
    amounts = F.coalesce("amounts", F.array_repeat(F.lit(0.0), 1 + n_genres))
    songs = materialize(
        lookup(songs, song_interest, ["song_key"], ["amounts"]).withColumn(
            "amounts", amounts
        )
    )

    popularity = F.col("amounts")[_CATALOG_RANKING_ID]
    ranking_totals = F.lit(
        songs.agg(weighted_sums(F.col("amounts"), F.lit(1))).first()[0]
    )
    artist_totals = songs.groupBy("artist_name").agg(
        F.sum(popularity).alias("of_artist")
    )
    return salted_lookup(songs, artist_totals, ["artist_name"], ["of_artist"]).select(
        "song_key",
        "artist_name",
        F.zip_with("amounts", ranking_totals, _safe_divide).alias("shares"),
        _safe_divide(popularity, F.col("of_artist")).alias("artist_share"),
    )


def _with_ranking_depths(users: DataFrame, k: int) -> DataFrame:
    """Return one row per user and shared ranking (``shelf``) with a positive retrieval ``depth``."""
    user_rankings = users.select("*", F.posexplode("mixture").alias("shelf", "part"))
    fraction = F.when(F.col("shelf") == _CATALOG_RANKING_ID, 1).otherwise(
        F.least(_OVERSAMPLING * F.col("part"), F.lit(1))
    )
    return user_rankings.withColumn(
        "depth", F.ceil((F.col("known") + k) * fraction)
    ).filter(F.col("depth") > 0)


def _build_shared_rankings(songs: DataFrame, users: DataFrame, k: int) -> DataFrame:
    """Assign each song its ``position`` in the catalog and genre rankings, up to the maximum depth any user needs."""
    entries = songs.select("song_key", F.posexplode("shares").alias("shelf", "share"))
    entries = entries.filter(
        (F.col("share") > 0) | (F.col("shelf") == _CATALOG_RANKING_ID)
    )
    max_depths = (
        _with_ranking_depths(users, k)
        .groupBy("shelf")
        .agg(F.max("depth").alias("depth"))
    )

    # Bin shares by power of two (about a thousand possible bins) and prune bins past the maximum depth before ranking.
    binned = entries.withColumn(
        "grade", F.floor(F.log2(F.greatest("share", F.lit(math.ulp(0)))))
    )
    n_above = F.sum("count").over(
        Window.partitionBy("shelf").orderBy(F.desc("grade"))
    ) - F.col("count")
    bins = (
        binned.groupBy("shelf", "grade")
        .count()
        .withColumn("above", n_above)
        .join(max_depths, "shelf")
    )
    pruned = binned.join(
        F.broadcast(bins.filter(F.col("above") < F.col("depth"))), ["shelf", "grade"]
    )
    pruned = materialize(
        pruned.select("shelf", "depth", (-F.col("share")).alias("behind"), "song_key")
    )
    ranked = add_row_number(pruned, ["shelf"], ["behind", "song_key"]).filter(
        F.col("position") <= F.col("depth")
    )
    return materialize(
        ranked.select("shelf", "position", "song_key").join(songs, "song_key")
    )


def _retrieve_candidates(requests: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each request to the top ``depth`` songs of its ranking, paginating to spread deep reads across tasks."""
    page_requests = requests.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_PAGE_SIZE)))
    )
    pages = rankings.withColumn(
        "start", F.col("position") - (F.col("position") - 1) % _PAGE_SIZE
    )
    candidates = salted_lookup(
        page_requests,
        pages,
        ["shelf", "start"],
        ["position", *_RANKING_ENTRY_COLS],
        "inner",
    )
    return candidates.filter(F.col("position") <= F.col("depth"))


def _shared_score(n_genres: int) -> Column:
    return sum(
        (F.col("mixture")[i] * F.col("shares")[i] for i in range(1 + n_genres)),
        F.lit(0.0),
    )


def _score_candidates(
    candidates: DataFrame, shared_score: Column, artist_weight: Column
) -> DataFrame:
    score = shared_score + F.coalesce(artist_weight, F.lit(0.0)) * F.col("artist_share")
    return candidates.select("user_id", "song_key", score.alias("score"))


def _get_light_user_candidates(
    users: DataFrame,
    artist_prefs: DataFrame,
    user_songs: DataFrame,
    rankings: DataFrame,
    n_genres: int,
    k: int,
) -> DataFrame:
    """Return the top ``k`` unplayed songs from the shared rankings for light users, whose history fits in one row."""
    light_users = users.filter("is_light")
    played = salted_lookup(user_songs, light_users, ["user_id"], [], "inner")
    played = played.groupBy("user_id").agg(F.collect_list("song_key").alias("played"))
    weights = F.map_from_entries(F.collect_list(F.struct("artist", "weight"))).alias(
        "weights"
    )
    histories = (
        light_users.repartition(get_shuffle_partitions(users.sparkSession), "user_id")
        .join(played, "user_id", "left")
        .join(
            artist_prefs.filter("is_light").groupBy("user_id").agg(weights),
            "user_id",
            "left",
        )
    )
    positions = _with_ranking_depths(histories, k).withColumn(
        "position", F.explode(F.sequence(F.lit(1), "depth"))
    )
    candidates = positions.join(
        F.broadcast(rankings.filter(F.col("position") <= _HEAD)), ["shelf", "position"]
    )
    unplayed = candidates.filter(
        F.isnull("played") | ~F.array_contains("played", F.col("song_key"))
    )
    scored = _score_candidates(
        unplayed, _shared_score(n_genres), F.try_element_at("weights", "artist_name")
    )
    # Use dense_rank so that a song retrieved from several rankings counts only once toward k.
    rank = F.dense_rank().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "song_key")
    )
    return scored.withColumn("place", rank).filter(F.col("place") <= k).drop("place")


def _get_heavy_user_candidates(
    users: DataFrame,
    artist_prefs: DataFrame,
    rankings: DataFrame,
    n_genres: int,
    k: int,
) -> DataFrame:
    """Return all scored candidates from the shared rankings for heavy users, who may have played most songs."""
    is_heavy = ~F.col("is_light")
    requests = _with_ranking_depths(users.filter(is_heavy), k).select(
        "user_id", "mixture", "shelf", "depth"
    )
    candidates = _retrieve_candidates(requests, rankings).withColumn(
        "shared_score", _shared_score(n_genres)
    )
    weighted = lookup(
        candidates,
        artist_prefs.filter(is_heavy),
        ["user_id", ("artist_name", "artist")],
        ["weight"],
    )
    return _score_candidates(weighted, F.col("shared_score"), F.col("weight"))


def _get_played_artist_candidates(
    artist_prefs: DataFrame, songs: DataFrame, n_genres: int, k: int
) -> DataFrame:
    """Return scored candidates from the top songs of each artist a user has played."""
    ranked = add_row_number(
        songs.withColumn("behind", -F.col("artist_share")),
        ["artist_name"],
        ["behind", "song_key"],
    )
    depth = F.col("known") + F.ceil(_OVERSAMPLING * k * F.col("weight"))
    requests = artist_prefs.select(
        "user_id",
        "mixture",
        "weight",
        F.col("artist").alias("shelf"),
        depth.alias("depth"),
    )
    candidates = _retrieve_candidates(
        requests, ranked.withColumn("shelf", F.col("artist_name"))
    )
    return _score_candidates(candidates, _shared_score(n_genres), F.col("weight"))
