"""Time-based train/test split of posts: the last week is held out for testing, and earlier posts are used for training."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from geotopics.functions.times import to_day
from geotopics.functions.topics import has_text, extract_keywords
from geotopics.grid import Grid
from geotopics.operators.grids import assign_tiles
from geotopics.operators.posts import (
    deduplicate_posts,
    has_location,
    with_location_and_texts,
)
from geotopics.plans.lineage import materialize_with_metrics

TEST_DAYS = 7
_FALLBACK_DATE = date(1970, 1, 1)


@dataclass(frozen=True)
class Holdout:
    """A split of posts with `post_id`, `day` and distinct `keywords`. `train` and `test` also have `ix` and `iy`."""

    train: DataFrame
    test: DataFrame
    unlocated: DataFrame
    first_day: date
    first_test_day: date

    def validation(self) -> tuple[DataFrame, DataFrame]:
        """Return (train, validation) sets for hyperparameter tuning, holding out the last week of the training posts."""
        is_validation = col("day") >= self.first_test_day - timedelta(days=TEST_DAYS)
        return self.train.filter(~is_validation), self.train.filter(is_validation)


def hold_out_last_week(posts: DataFrame, grid: Grid) -> Holdout:
    """Split the deduplicated posts that have keywords. The test week ends on the day of the last post inside the grid."""
    keyword_posts = deduplicate_posts(with_location_and_texts(posts)).filter(
        has_text("texts")
    )
    keyword_posts = keyword_posts.select(
        "post_id",
        to_day("created_at").alias("day"),
        "lng",
        "lat",
        extract_keywords("texts").alias("keywords"),
    )
    is_located = coalesce(has_location(), lit(False))
    in_grid_day = when(is_located & grid.contains(), col("day"))
    keyword_posts, date_range = materialize_with_metrics(
        keyword_posts, first=F.min(in_grid_day), last=F.max(in_grid_day)
    )

    first_test_day = (date_range["last"] or _FALLBACK_DATE) - timedelta(
        days=TEST_DAYS - 1
    )
    tiled_posts = assign_tiles(keyword_posts.filter(is_located), grid)
    is_test = col("day") >= first_test_day
    return Holdout(
        tiled_posts.filter(~is_test),
        tiled_posts.filter(is_test),
        keyword_posts.filter(~is_located),
        date_range["first"] or _FALLBACK_DATE,
        first_test_day,
    )
