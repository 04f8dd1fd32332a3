"""Jobs that train models on posts and points.

Models trained on posts hold out the last week as a test set. Hyperparameters are tuned on the week before it.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, concat_ws, desc, sort_array, struct

from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.learning import (
    authors,
    categories,
    centres,
    communities,
    forecast,
    post_tiles,
    recommend,
    themes,
    vectors,
)
from geotopics.learning.holdout import hold_out_last_week
from geotopics.operators.keyword_network import build_keyword_edges
from geotopics.operators.posts import (
    count_keyword_occurrences,
    assign_unique_posts_to_tiles,
)
from geotopics.operators.tiles import tile_topic_weights
from geotopics.plans.joins import lookup_join
from geotopics.plans.lineage import materialize
from geotopics.presets import ITALY, ITALY_HALF
from geotopics.sources.inputs import read_input
from geotopics.sources.outputs import Workspace
from geotopics.sources.tile_store import TileStore

ITALY_COARSE = ITALY.resized(2)
VECTOR_SIZE = 16
_DEFAULT_SEARCHES = 20
_KEYWORDS_PER_THEME_NAME = 8


def learn_post_tiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
) -> DataFrame:
    """Train a model to predict a post's tile from its keywords, and return its predictions for the test week.

    Writes `model` and `placed_posts`, the predictions for posts that have keywords but no location.
    """
    workspace = Workspace(spark, out_dir)
    holdout = hold_out_last_week(read_input(spark, data_dir, "posts"), grid)
    smoothing = post_tiles.tune_smoothing(*holdout.validation())
    model = post_tiles.train_tile_model(
        holdout.train, smoothing, workspace.output("model")
    )
    workspace.output("placed_posts").replace(
        post_tiles.predict_tiles(holdout.unlocated, model), grid=asdict(grid)
    )
    return holdout.test.select("post_id", *TILE_COLUMNS).join(
        post_tiles.predict_tiles(holdout.test, model), "post_id"
    )


def forecast_tile_volume(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY
) -> DataFrame:
    """Forecast each tile's daily post count for the test week, alongside the actual counts."""
    return forecast.forecast_volume(
        hold_out_last_week(read_input(spark, data_dir, "posts"), grid)
    )


def recommend_tile_topics(
    spark: SparkSession, data_dir: str, *, grid: Grid = ITALY_HALF, limit: int = 10
) -> DataFrame:
    """Recommend new keywords for each tile, and flag those that appeared there in the test week."""
    holdout = hold_out_last_week(read_input(spark, data_dir, "posts"), grid)
    bonus = recommend.tune_bonus(*holdout.validation(), grid, limit)
    return recommend.with_hits(
        recommend.recommend_keywords(holdout.train, grid, limit, bonus), holdout.test
    )


def detect_automated_authors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect automated authors by fitting a mixture model to how repetitive their posts are.

    Writes `authors`, with the fitted parameters in its `habits` metadata.
    """
    profiles = materialize(
        authors.build_author_profiles(read_input(spark, data_dir, "posts"))
    )
    mixture_params = authors.fit_author_mixture(profiles)
    scored_authors = authors.score_authors(profiles, mixture_params)
    return (
        Workspace(spark, out_dir)
        .output("authors")
        .replace(scored_authors, habits=mixture_params)
        .read()
    )


def build_tiles_without_automated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY,
) -> DataFrame:
    """Sum keyword weights per tile over deduplicated posts, excluding automated authors.

    Writes `authors` (see `detect_automated_authors`) and the tile store `tiles`.
    """
    workspace = Workspace(spark, out_dir)
    automated_authors = (
        detect_automated_authors(spark, data_dir, workspace.root)
        .filter("is_automated")
        .select("user_id")
    )
    tiled_posts = assign_unique_posts_to_tiles(
        read_input(spark, data_dir, "posts"), grid
    ).select("post_id", "user_id", *TILE_COLUMNS, "texts")
    human_posts = lookup_join(tiled_posts, automated_authors, ["user_id"], "left_anti")
    return (
        TileStore.of(workspace)
        .save(count_keyword_occurrences(human_posts, TILE_COLUMNS), grid)
        .weights()
    )


def learn_keyword_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each frequent keyword's category from manual labels and keyword co-occurrence.

    Every fifth labelled keyword is held out. Writes `categories`.
    """
    points = read_input(spark, data_dir, "points")
    keywords = categories.split_keywords(
        points, read_input(spark, data_dir, "keyword_labels")
    )
    predictions = categories.predict_categories(points, keywords)
    return Workspace(spark, out_dir).output("categories").replace(predictions).read()


def learn_activity_centres(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY_COARSE,
) -> DataFrame:
    """Fit as many cluster centres as `grid` has tiles, and assign each point in the grid to the nearest one.

    Writes `centres`.
    """
    points = read_input(spark, data_dir, "points").filter(grid.contains())
    fitted_centres = centres.fit_centres(points, grid)
    Workspace(spark, out_dir).output("centres").replace(
        centres.centres_to_dataframe(spark, fitted_centres)
    )
    return centres.assign_centres(points, fitted_centres).select(
        "point_id", "cluster_no", "centre_lng", "centre_lat"
    )


def learn_tile_themes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    grid: Grid = ITALY_HALF,
    theme_count: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Fit a topic model and return each tile's theme mixture, labelling themes by their most probable keywords.

    Writes each theme's keyword probabilities to `themes`.
    """
    weights = tile_topic_weights(read_input(spark, data_dir, "points"), grid)
    keywords, shares = themes.fit_themes(weights, theme_count, seed)
    themes_table = Workspace(spark, out_dir).output("themes").replace(keywords)
    top_keywords = themes_table.read().filter(col("rank") <= _KEYWORDS_PER_THEME_NAME)
    label = concat_ws(
        ",", sort_array(collect_list(struct("rank", "keyword")))["keyword"]
    )
    labelled_shares = shares.join(
        top_keywords.groupBy("theme_no").agg(label.alias("theme_keywords")), "theme_no"
    )
    return labelled_shares.select(*TILE_COLUMNS, "theme_no", "share", "theme_keywords")


def learn_keyword_vectors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Train keyword embeddings, so that keywords used in similar contexts have high cosine similarity.

    Writes `vectors`, and returns their components as the columns `v0`, `v1` and so on.
    """
    embeddings = vectors.train_keyword_vectors(
        read_input(spark, data_dir, "points"), size
    )
    vectors_df = Workspace(spark, out_dir).output("vectors").replace(embeddings).read()
    return vectors_df.select(
        "keyword",
        "point_count",
        *(col("vector")[i].alias(f"v{i}") for i in range(size)),
    )


def related_keywords(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    searches: Sequence[str] = (),
    limit: int = 10,
) -> DataFrame:
    """Expand each search term with its nearest neighbours in the keyword embedding space.

    `searches` defaults to the most frequent keywords. Reads `vectors`, training it first if it does not exist.
    """
    vectors_table = Workspace(spark, out_dir).output("vectors")
    if not vectors_table.exists:
        vectors_table.replace(
            vectors.train_keyword_vectors(
                read_input(spark, data_dir, "points"), VECTOR_SIZE
            )
        )
    keywords_by_frequency = (
        vectors_table.read().orderBy(desc("point_count"), "keyword").select("keyword")
    )
    searches = list(searches) or [
        row.keyword for row in keywords_by_frequency.take(_DEFAULT_SEARCHES)
    ]
    return vectors.find_related_keywords(vectors_table.read(), searches, limit)


def keyword_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect broad communities in the keyword co-occurrence graph."""
    return communities.find_communities(
        build_keyword_edges(read_input(spark, data_dir, "points"))
    )
