"""Test that high fan-out operations return correct results with low shuffle volume. All data is synthetic."""

import math
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from itertools import combinations, combinations_with_replacement, product
from pathlib import Path

from geotopics.jobs.streams import stream_answer_requests
from geotopics.learning import communities, post_tiles
from geotopics.operators import areas, colocation
from geotopics.operators.grids import with_span
from geotopics.presets import ITALY
from tests.support import make_area, at, make_df, post, rows, write_tables

MB = 1_000_000
TILES = list(product(range(8), range(12)))


def measure_shuffle_bytes(spark, action):
    """Run `action` and return its result and the total bytes of the shuffle files written while it ran."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    file_sizes = {}
    done = False
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not done:
            done = wait([future], timeout=0.2).done
            for path in list_shuffle_files() - existing_files:
                with suppress(FileNotFoundError):
                    file_sizes[path] = path.stat().st_size
    return future.result(), sum(file_sizes.values())


def test_tile_model_weights_are_not_shuffled_per_post(strained_spark, out):
    rng = random.Random(1)
    words = [f"word{n}" for n in range(60)]
    schema = "post_id bigint, keywords array<string>, ix bigint, iy bigint"
    train = [(n, rng.sample(words, 4), *rng.choice(TILES)) for n in range(3000)]
    test = [(n, rng.sample([*words, "new"], 3), 0, 0) for n in range(12_000)] + [
        (12_000, ["new"], 0, 0)
    ]
    model = post_tiles.train_tile_model(
        make_df(strained_spark, schema, train), 3, out.output("model")
    )
    posts = make_df(strained_spark, schema, [*test, (-1, [], 0, 0), (-2, None, 0, 0)])
    predictions, size = measure_shuffle_bytes(
        strained_spark, lambda: rows(post_tiles.predict_tiles(posts, model))
    )

    totals = Counter(row[2:] for row in train)
    counts = Counter((word, row[2:]) for row in train for word in row[1])
    weights = {
        key: math.log1p(count / totals[key[1]] * len(train) / 3)
        for key, count in counts.items()
    }
    for (post_id, keywords, *_), prediction in zip(test, predictions, strict=True):
        scores = {
            tile: math.log(totals[tile])
            + sum(weights.get((kw, tile), 0) for kw in keywords)
            for tile in totals
        }
        assert (
            prediction[0] == post_id
            and scores[prediction[1:]] > max(scores.values()) - 1e-5
        )
    assert size < 0.63 * MB


def test_footprints_are_not_shuffled_per_candidate_pair(strained_spark):
    rng = random.Random(2)
    footprints = {f"word{n}": set(rng.sample(range(500), 150)) for n in range(300)}
    actual, size = measure_shuffle_bytes(
        strained_spark, lambda: run_colocated_keywords(strained_spark, footprints)
    )
    assert size < 2 * MB
    assert actual == find_similar_pairs(footprints) != []


def test_finds_all_similar_pairs_across_blocks_and_with_skewed_hour(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(colocation, "_SLOTS_PER_BLOCK", 2500)
    rng = random.Random(3)
    footprints = {
        f"word{n}": {0, *rng.sample(range(1, 900), rng.choice([3, 4, 4, 6, 12]))}
        for n in range(1200)
    }
    footprints |= {
        f"nested{size}": set(range(size)) for size in (5, 11, 25, 26, 55, 125, 130)
    }
    assert (
        run_colocated_keywords(strained_spark, footprints)
        == find_similar_pairs(footprints)
        != []
    )


def run_colocated_keywords(spark, footprints):
    posts = [
        post(
            hour,
            (11, 46),
            *(word for word in footprints if hour in footprints[word]),
            created_at=at(hours=hour),
        )
        for hour in set().union(*footprints.values())
    ]
    return rows(
        colocation.find_colocated_keywords(make_df(spark, "posts", posts), ITALY)
    )


def find_similar_pairs(footprints):
    pairs = combinations(
        sorted(item for item in footprints.items() if len(item[1]) > 4), 2
    )
    jaccard_scores = (
        (a, b, len(hours_a & hours_b) / len(hours_a | hours_b))
        for (a, hours_a), (b, hours_b) in pairs
    )
    return [pair for pair in jaccard_scores if pair[2] >= 0.2]


def test_edges_are_not_shuffled_individually_per_iteration(strained_spark):
    cliques = [[f"{name}{n:03}" for n in range(220)] for name in "abc"]
    edges = [
        (a, b, 1) for clique in cliques for a, b in product(clique, clique) if a != b
    ]
    edges_df = make_df(
        strained_spark, "keyword string, other string, strength bigint", edges
    )
    actual, size = measure_shuffle_bytes(
        strained_spark, lambda: rows(communities.find_communities(edges_df))
    )
    assert actual == [
        (keyword, 219, clique[0], 220) for clique in cliques for keyword in clique
    ]
    assert size < 40 * len(edges)


def test_requests_do_not_shuffle_a_row_per_span_and_keyword(strained_spark, tmp_path):
    words = [f"word{n:03}" for n in range(300)]
    posts = [post(n, (9.5 + ix, 36.5 + iy), *words) for n, (ix, iy) in enumerate(TILES)]
    spans = list(
        product(
            combinations_with_replacement(range(8), 2),
            combinations_with_replacement(range(6), 2),
        )
    )
    urls = [
        f"/?x0={9 + x0}&y0={36 + y0}&x1={10 + x1}&y1={37 + y1}"
        for (x0, x1), (y0, y1) in spans
    ]
    request_log = [(n, at(days=1), None, url) for n, url in enumerate(urls)]
    data_dir = write_tables(tmp_path, posts=posts, request_log=request_log)
    actual, size = measure_shuffle_bytes(
        strained_spark, lambda: rows(stream_answer_requests(strained_spark, data_dir))
    )
    assert actual == [
        (n, words[0], (x1 - x0 + 1) * (y1 - y0 + 1))
        for n, ((x0, x1), (y0, y1)) in enumerate(spans)
    ]
    assert size < 3 * MB


def test_main_topic_uses_span_totals_and_breaks_ties_across_blocks(
    strained_spark, monkeypatch
):
    monkeypatch.setattr(areas, "_COUNTS_PER_BLOCK", 1)
    tied_counts = [
        (1, ix, 0, keyword, 2.0) for ix in (0, 1) for keyword in ("😀", "ｚ")
    ]
    counts = [
        *tied_counts,
        (1, 0, 0, "west", 3.0),
        (1, 1, 0, "east", 3.0),
        (2, 0, 0, "unasked", 9.0),
    ]
    tiles = make_df(
        strained_spark,
        "day int, ix bigint, iy bigint, keyword string, weight double",
        counts,
    )
    boxes = make_df(
        strained_spark,
        "areas",
        [make_area(9, 36, 11, 37), make_area(9, 36, 10, 37), make_area(9, 40, 11, 41)],
    )
    queries = with_span(boxes, ITALY).crossJoin(
        make_df(strained_spark, "day int", [(1,), (3,)])
    )
    main_topics = queries.join(
        areas.span_main_topics(tiles, queries, ITALY, "day"), ["span", "day"]
    )
    assert rows(main_topics, "area_id", "day", "main_keyword", "main_weight") == [
        (1, 1, "ｚ", 4),
        (2, 1, "west", 3),
    ]
