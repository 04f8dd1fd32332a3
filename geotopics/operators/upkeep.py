"""Incremental updates to stored tables. Every update is idempotent and safe to interrupt.

There are few collection runs, so merged runs are tracked in the tile store's metadata. Posts are too
numerous for that, so they are recorded in a `Ledger` first.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    every,
    lit,
    max_by,
    some,
    struct,
    when,
)

from geotopics.functions.locations import (
    place_centre,
    place_has_bbox,
    place_is_specific,
    place_bounds,
)
from geotopics.functions.numbers import count_as_weight, round_coordinate, sum_weights
from geotopics.functions.times import to_day
from geotopics.grid import TILE_COLUMNS, Grid
from geotopics.operators.posts import (
    deduplicate_posts,
    with_location_and_texts,
    count_keyword_occurrences,
    occurrences,
    assign_located_to_tiles,
    assign_posts_to_tiles,
)
from geotopics.operators.tiles import tile_topic_weights
from geotopics.plans.joins import lookup_join
from geotopics.sources.ledgers import Ledger
from geotopics.sources.outputs import Output
from geotopics.sources.tile_store import TileStore, validate_grid

_DELIVERY_COLUMNS = ["post_id", "received_at", *TILE_COLUMNS, "texts"]


def merge_runs(store: TileStore, points: DataFrame, grid: Grid) -> None:
    """Merge the runs in `points` that are not yet in the store, without reprocessing earlier points.

    Each stored row records its `previous_weight` and the merge `outcome`: `inserted`, `updated` or `kept`.
    """
    validate_grid(store.output, grid)
    merged_runs = store.output.notes.get("runs") if store.output.exists else []
    if merged_runs is None:
        raise ValueError(
            "the store was not built run by run, so merging could count a run twice"
        )
    new_points = points.filter(~col("run_no").isin(merged_runs))
    new_runs = new_points.agg(collect_set("run_no")).first()[0]
    if store.output.exists and not new_runs:
        return

    weights = tile_topic_weights(new_points, grid).withColumn("is_new", lit(True))
    if store.output.exists:
        weights = weights.union(store.weights().withColumn("is_new", lit(False)))
    updated_weights = weights.groupBy(*TILE_COLUMNS, "keyword").agg(
        sum_weights().alias("weight"),
        sum_weights(when(~col("is_new"), col("weight"))).alias("previous_weight"),
        when(every("is_new"), "inserted")
        .when(some("is_new"), "updated")
        .otherwise("kept")
        .alias("outcome"),
    )
    store.update(updated_weights, grid, runs=sorted(merged_runs + new_runs))


def add_posts(
    store: TileStore, additions_output: Output, posts: DataFrame, grid: Grid
) -> None:
    """Add the deliveries in `posts` missing from the `additions_output` ledger, counting each duplicate separately."""
    validate_grid(store.output, grid)
    if store.output.exists and "additions" not in store.output.notes:
        raise ValueError(
            "the store keeps no record of its posts, so adding could count a post twice"
        )
    ledger = Ledger(additions_output, ["post_id"], note="additions")
    deliveries = assign_posts_to_tiles(posts, grid).select(_DELIVERY_COLUMNS)
    pending = ledger.record(ledger.beyond(deliveries), store.output)
    deltas = count_keyword_occurrences(pending, TILE_COLUMNS).withColumn(
        "removed_weight", lit(0.0)
    )
    store.update(_apply_weight_deltas(store, deltas), grid, additions=ledger.loads)


def retract_posts(
    store: TileStore,
    additions_output: Output,
    retractions_output: Output,
    deletions: DataFrame,
) -> None:
    """Subtract the deliveries of deleted posts from the store, exactly as recorded in the `additions_output` ledger.

    Rows with no remaining weight are dropped; the rest track their cumulative `removed_weight`.
    """
    ledger = Ledger(retractions_output, ["post_id"])
    deleted_ids = retractions_output.with_stored(deletions.select("post_id")).distinct()
    deleted_deliveries = lookup_join(
        additions_output.read().select(_DELIVERY_COLUMNS),
        deleted_ids,
        ["post_id"],
        "left_semi",
    )
    pending = ledger.record(ledger.beyond(deleted_deliveries), store.output)
    deltas = count_keyword_occurrences(pending, TILE_COLUMNS).withColumns(
        {"weight": -col("weight"), "removed_weight": col("weight")}
    )
    store.update(_apply_weight_deltas(store, deltas), store.grid, loads=ledger.loads)


def _apply_weight_deltas(store: TileStore, deltas: DataFrame) -> DataFrame:
    sums = (sum_weights(name).alias(name) for name in ("weight", "removed_weight"))
    return (
        store.output.with_stored(deltas)
        .groupBy(*TILE_COLUMNS, "keyword")
        .agg(*sums)
        .filter(col("weight") > 0)
    )


def upsert_daily_partitions(
    daily_output: Output, ledger_output: Output, batch: DataFrame, grid: Grid
) -> None:
    """Merge a batch's new posts into tile weights partitioned by `day`, overwriting only the affected partitions.

    `late_weight` is the weight from late-arriving posts, first received after the day they were created.
    """
    validate_grid(daily_output, grid)
    ledger = Ledger(ledger_output, ["post_id"])
    posts = deduplicate_posts(with_location_and_texts(batch)).select(
        "post_id",
        to_day("created_at").alias("day"),
        (to_day("received_at") > to_day("created_at")).alias("is_late"),
        "lng",
        "lat",
        "texts",
    )
    pending = assign_located_to_tiles(
        ledger.record(ledger.unseen(posts), daily_output), grid
    )
    affected_days = pending.agg(collect_set("day")).first()[0]

    keys = ["day", *TILE_COLUMNS, "keyword"]
    deltas = (
        occurrences(pending)
        .groupBy(keys)
        .agg(
            count_as_weight().alias("weight"),
            count_if("is_late").cast("double").alias("late_weight"),
        )
    )
    totals = (
        daily_output.with_stored(deltas, affected_days)
        .groupBy(keys)
        .agg(F.sum("weight").alias("weight"), F.sum("late_weight").alias("late_weight"))
    )
    daily_output.replace_partitions(
        totals.orderBy(keys), affected_days, loads=ledger.loads, grid=asdict(grid)
    )


def upsert_places(catalog: Output, ledger_output: Output, batch: DataFrame) -> None:
    """Upsert the places from a batch of posts into the place catalog. Batches may arrive in any order.

    A place's attributes come from its latest post, which is identified by `as_of`.
    """
    tagged_posts = batch.filter(col("place_id").isNotNull())
    ledger = Ledger(ledger_output, ["place_id", "post_id"])
    pending = ledger.record(
        ledger.unseen(tagged_posts.select("place_id", "post_id").distinct()), catalog
    )
    new_post_counts = pending.groupBy("place_id").agg(count("*").alias("post_count"))

    place_updates = tagged_posts.withColumns(place_bounds()).select(
        "place_id",
        col("place.name").alias("place_name"),
        "place.country",
        *(
            when(place_has_bbox(), coordinate).alias(name)
            for name, coordinate in place_centre().items()
        ),
        (place_has_bbox() & place_is_specific()).alias("is_specific"),
        lit(0).cast("bigint").alias("post_count"),
        col("created_at").alias("first_seen"),
        col("created_at").alias("last_seen"),
        struct("created_at", "post_id", "received_at").alias("as_of"),
    )
    combined = catalog.with_stored(place_updates).unionByName(
        new_post_counts, allowMissingColumns=True
    )
    places = combined.groupBy("place_id").agg(
        max_by(
            struct("place_name", "country", "lng", "lat", "is_specific"), "as_of"
        ).alias("latest"),
        F.sum("post_count").alias("post_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("as_of").alias("as_of"),
    )
    places = places.select(
        "place_id", "latest.*", "post_count", "first_seen", "last_seen", "as_of"
    )
    rounded = places.withColumns(
        {name: round_coordinate(col(name)) for name in ("lng", "lat")}
    )
    catalog.replace(rounded, loads=ledger.loads)
