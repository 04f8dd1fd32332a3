"""Small numpy routines that run inside tasks on pieces of bounded size."""

import math
import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DENSE_ROWS = 2048
_MEDIAN_TOLERANCE = 1e-6
_MEDIAN_MAX_ITERATIONS = 200
_SCORES_PER_STEP = 1 << 16
_SETS_PER_BATCH = 16
# Sorting or searching for an entry costs about as much as counting so many.
_SEARCH_COST = 8


def compute_column_dot_products(entries: pd.DataFrame) -> pd.DataFrame:
    """The non-zero dot products (`a` < `b`, `dot`) of the columns of a sparse (`row`, `column`, `value`) matrix."""
    rows = pd.factorize(entries["row"])[0]
    columns, names = pd.factorize(entries["column"], sort=True)
    values = entries["value"].to_numpy()
    order = np.argsort(rows)
    products = np.zeros((len(names), len(names)))
    for piece in np.split(
        order,
        np.searchsorted(
            rows[order], np.arange(_DENSE_ROWS, rows.max() + 1, _DENSE_ROWS)
        ),
    ):
        dense = np.zeros((_DENSE_ROWS, len(names)))
        dense[rows[piece] % _DENSE_ROWS, columns[piece]] = values[piece]
        products += dense.T @ dense
    a, b = np.nonzero(np.triu(products, 1))
    return pd.DataFrame({"a": names[a], "b": names[b], "dot": products[a, b]})


def geometric_medians(xs: pd.Series, ys: pd.Series, masses: pd.Series) -> pd.DataFrame:
    """For each row's weighted positions, the (`x`, `y`) with the least mean `distance` to them.

    The ellipsoid method keeps an ellipse around the optimum and halves it along the gradient. Unlike
    Weiszfeld's iteration it does not slow down when the optimum is at or near a pile of points.
    """
    owner = np.repeat(np.arange(len(xs)), xs.map(len))
    positions = np.column_stack(
        [np.concatenate(xs.tolist()), np.concatenate(ys.tolist())]
    )
    shares = np.concatenate(masses.tolist()).astype(float)
    shares /= np.bincount(owner, shares)[owner]

    def mean(vectors: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(owner, shares * component) for component in vectors.T]
        )

    def distance_and_gradient(centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        offsets = centres[owner] - positions
        lengths = np.hypot(*offsets.T)[:, None]
        return mean(lengths)[:, 0], mean(offsets / np.where(lengths > 0, lengths, 1))

    centres = mean(positions)
    best = centres.copy()
    least = distance_and_gradient(centres)[0]
    axes = least[:, None, None] * np.eye(2)
    for _ in range(_MEDIAN_MAX_ITERATIONS):
        distances, gradients = distance_and_gradient(centres)
        better = distances < least
        best[better], least[better] = centres[better], distances[better]
        normals = np.einsum("kij,ki->kj", axes, gradients)
        slack = np.hypot(*normals.T)
        open_ = slack > _MEDIAN_TOLERANCE * least
        if not open_.any():
            break
        normals = normals[open_] / slack[open_, None]
        reach = np.einsum("kij,kj->ki", axes[open_], normals)
        centres[open_] -= reach / 3
        axes[open_] = (
            (axes[open_] + (3**-0.5 - 1) * reach[:, :, None] * normals[:, None, :])
            * 2
            * 3**-0.5
        )
    return pd.DataFrame({"x": best[:, 0], "y": best[:, 1], "distance": least})


def likeliest_tiles(
    posts: pa.Table, model: pa.Table, *, smoothings: list[float]
) -> pa.Table:
    """Replace each post's `keywords` by its best tile, as `guess0`, `guess1` and so on for each smoothing.

    `model` has `evidence` for at least one tile for each of those keywords. Ties go to the lowest tile.
    """
    entries, starts = _flatten_lists(model["evidence"])
    ix, iy, tile_posts, lifts = (
        entries.field(name).to_numpy() for name in ("ix", "iy", "tile_posts", "lift")
    )
    tiles = pd.factorize(
        pd.factorize(ix, sort=True)[0] * len(iy) + pd.factorize(iy, sort=True)[0],
        sort=True,
    )[0]
    examples = np.zeros(tiles.max() + 1, np.int64)
    examples[tiles] = np.arange(len(tiles))
    priors = np.log(tile_posts[examples])
    tile_count = len(examples)

    keywords, bounds = _flatten_lists(posts["keywords"])
    rows = _find_indices(keywords, model["keyword"])
    owners = _get_parent_indices(bounds)
    lengths = np.diff(starts)[rows]
    ends = np.cumsum(lengths)
    cuts = bounds[1:-1][np.diff(ends[bounds[1:] - 1] // _SCORES_PER_STEP) > 0]
    best = np.zeros((len(smoothings), len(posts)), np.int64)
    for uses in np.split(np.arange(len(rows)), cuts):
        counts = lengths[uses]
        picked = np.repeat(
            starts[rows[uses] + 1] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        cell_of, cells = pd.factorize(
            np.repeat(owners[uses] * tile_count, counts) + tiles[picked]
        )
        owner, tile = np.divmod(cells, tile_count)
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        for chosen, smoothing in zip(best, smoothings, strict=True):
            scores = (
                priors[tile] + np.bincount(cell_of, np.log1p(lifts[picked] / smoothing))
            ).astype(np.float32)
            chosen[owner[firsts]] = np.minimum.reduceat(
                np.where(_is_group_max(scores, firsts), tile, tile_count), firsts
            )

    guessed = posts.drop_columns("keywords")
    for number, chosen in enumerate(examples[best]):
        guess = pa.StructArray.from_arrays([ix[chosen], iy[chosen]], ["ix", "iy"])
        guessed = guessed.append_column(f"guess{number}", guess)
    return guessed


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The elements of all lists end to end, and the bounds of the lists among them."""
    joined = lists.combine_chunks()
    return joined.flatten(), np.append(0, np.cumsum(joined.value_lengths().to_numpy()))


def _get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the list that each unpacked element is from."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def _find_indices(
    values: pa.Array | pa.ChunkedArray, keys: pa.ChunkedArray
) -> np.ndarray:
    """Where each of `values` is in `keys`, which have them all."""
    return pc.index_in(values, keys.combine_chunks()).to_numpy()


def _is_group_max(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Whether each value is the greatest of its run. The runs begin at `firsts`."""
    return values == np.repeat(
        np.maximum.reduceat(values, firsts), np.diff(firsts, append=len(values))
    )


def find_similar_footprints(
    footprints: pa.Table, min_similarity: float
) -> Iterator[pa.RecordBatch]:
    """The pairs (`one`, `other`, `similarity`) of a `keyword` whose `block` is the `lower` and one of the `upper`."""
    lower, upper = (
        footprints.filter(pc.equal(footprints["block"], footprints[side]))
        for side in ("lower", "upper")
    )
    is_one_block = len(lower) == len(footprints)
    ones = lower["keyword"].combine_chunks()
    others = upper["keyword"].combine_chunks()
    for found in batched(
        _find_similar_sets(
            lower["slots"], upper["slots"], min_similarity, is_one_block
        ),
        _SETS_PER_BATCH,
    ):
        one, other, similarity = map(np.concatenate, zip(*found, strict=True))
        yield pa.record_batch(
            {
                "one": ones.take(one),
                "other": others.take(other),
                "similarity": similarity,
            }
        )


def _find_similar_sets(
    sets: pa.ChunkedArray, others: pa.ChunkedArray, least: float, later_only: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Set by set: its number, those of the `others` with a Jaccard similarity of `least` or more, and that similarity.

    A set that must share n members with a partner shares one that is not among its n - 1 most widely held.
    The holders of those need not be gone through, but only searched for the partners found by the rest.
    """
    members, bounds = _flatten_lists(others)
    sizes = np.diff(bounds)
    codes, known = pd.factorize(members.to_numpy())
    holders = _get_parent_indices(bounds)[np.argsort(codes, kind="stable")]
    smallest = sizes.min()
    # The extra last code has no holders. It stands for the members that none of the others has.
    crowds = np.bincount(codes, minlength=len(known) + 1)
    extents = np.column_stack([np.cumsum(crowds) - crowds, np.cumsum(crowds)])

    members, bounds = _flatten_lists(sets)
    codes = pd.Index(known).get_indexer(members.to_numpy())
    for number, size in enumerate(np.diff(bounds).tolist()):
        needed = max(1, math.ceil(least / (1 + least) * (size + smallest) * (1 - 1e-9)))
        if needed > size:
            continue
        own = codes[bounds[number] : bounds[number + 1]]
        own = own[crowds[own].argsort()]
        lengths = crowds[own]
        walked = lengths.searchsorted(
            _SEARCH_COST * lengths[: size - needed + 1].sum(), "right"
        )
        met = np.concatenate(
            [holders[start:end] for start, end in extents[own[:walked]].tolist()]
        )
        partners, shared = _count_frequent_values(
            met, len(sizes), needed - (size - walked)
        )
        for start, end in extents[own[walked:]].tolist():
            crowd = holders[start:end]
            shared += crowd.take(crowd.searchsorted(partners), mode="clip") == partners
        similarity = shared / (size + sizes[partners] - shared)
        kept = (similarity >= least) & (partners > (number if later_only else -1))
        if kept.any():
            yield np.full(kept.sum(), number), partners[kept], similarity[kept]


def _count_frequent_values(
    numbers: np.ndarray, limit: int, at_least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Those of `numbers`, which are all under `limit`, that occur `at_least` times, and how often they do."""
    if len(numbers) * _SEARCH_COST < limit:
        values, counts = np.unique(numbers, return_counts=True)
        return values[counts >= at_least], counts[counts >= at_least]
    counts = np.bincount(numbers)
    values = np.flatnonzero(counts >= at_least)
    return values, counts[values]


def best_communities(nodes: pa.Table, labels: pa.Table, *, total: int) -> pa.Table:
    """Each `node`'s `surplus` and `volume` where it is, and the `option` that gains it most, with its `option_volume`.

    `labels` has the `community` and `volume` of all `others` that the nodes link to, which include themselves.
    Ties go to a node's own community, and then to the highest.
    """
    others, bounds = _flatten_lists(nodes["others"])
    strengths = _flatten_lists(nodes["strengths"])[0].to_numpy()
    owners = _get_parent_indices(bounds)
    selves = _find_indices(nodes["node"], labels["node"])
    neighbours = _find_indices(others, labels["node"])
    codes, communities = pd.factorize(labels["community"].to_numpy(), sort=True)
    count = len(communities)
    volumes = np.zeros(count, np.int64)
    volumes[codes] = labels["volume"].to_numpy()

    cell_of, cells = pd.factorize(owners * count + codes[neighbours])
    owner, option = np.divmod(cells, count)
    degrees = np.bincount(owners, strengths)
    loops = np.bincount(owners, strengths * (neighbours == selves[owners]))
    is_own = option == codes[selves][owner]
    surplus = (
        np.bincount(cell_of, strengths) - (degrees / total)[owner] * volumes[option]
    )
    gain = surplus - np.where(is_own, (loops - degrees / total * degrees)[owner], 0)
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    best = (
        np.maximum.reduceat(
            np.where(_is_group_max(gain, firsts), option + is_own * count, -1), firsts
        )
        % count
    )
    columns = [
        nodes["node"],
        surplus[is_own],
        volumes[codes[selves]],
        communities[best],
        volumes[best],
    ]
    return pa.table(
        columns, names=["node", "surplus", "volume", "option", "option_volume"]
    )


def community_links(nodes: pa.Table, labels: pa.Table) -> pa.Table:
    """The summed `strength` of the nodes' links by the `community` at either end, as `node` and `other`."""
    others, bounds = _flatten_lists(nodes["others"])
    ends = _find_indices(nodes["node"], labels["node"])[
        _get_parent_indices(bounds)
    ], _find_indices(others, labels["node"])
    columns = [
        *map(labels["community"].take, ends),
        _flatten_lists(nodes["strengths"])[0],
    ]
    links = pa.table(columns, names=["node", "other", "strength"]).group_by(
        ["node", "other"], use_threads=False
    )
    return links.aggregate([("strength", "sum")]).rename_columns(
        ["node", "other", "strength"]
    )


def span_leaders(spans: pa.Table, tiles: pa.Table) -> pa.Table:
    """The ranges `ix0`..`ix1`, `iy0`..`iy1` that cover a row of `tiles`, with their heaviest `keyword` and `weight`.

    Weights are positive whole numbers, so their sums are exact. Ties go to the lowest keyword by code point.
    """
    tiles = tiles.sort_by("ix")
    keywords = pa.chunked_array([tiles["keyword"].unique().sort()])
    codes = _find_indices(tiles["keyword"], keywords)
    ix, iy, weights = (tiles[name].to_numpy() for name in ("ix", "iy", "weight"))
    ix0, iy0, ix1, iy1 = (
        spans[name].to_numpy() for name in ("ix0", "iy0", "ix1", "iy1")
    )
    leaders = np.zeros(len(spans), np.int64)
    heaviest = np.zeros(len(spans))
    for number, (start, end) in enumerate(
        zip(ix.searchsorted(ix0), ix.searchsorted(ix1, "right"), strict=True)
    ):
        covered = start + np.flatnonzero(
            (iy[start:end] >= iy0[number]) & (iy[start:end] <= iy1[number])
        )
        sums = np.bincount(codes[covered], weights[covered], minlength=1)
        leaders[number] = sums.argmax()
        heaviest[number] = sums[leaders[number]]
    found = np.flatnonzero(heaviest)
    led = spans.take(found).append_column("keyword", keywords.take(leaders[found]))
    return led.append_column("weight", pa.array(heaviest[found]))
