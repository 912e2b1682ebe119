"""Tests for clustering and redirect resolution with long chains, cycles and high fan-in."""

import random

import pytest

from solerow import NotConvergedError
from solerow.operators import redirects
from solerow.operators.clusters import cluster_by_any_key
from tests.comparison import assert_same_rows


@pytest.fixture
def chain(table):
    """Return a chain of rows with shuffled IDs, each sharing one of three keys with the next."""
    ids = random.Random(1).sample(range(600), 600)
    rows = []
    for position, row_id in enumerate(ids):
        keys = [None] * 3
        keys[position % 3], keys[(position + 1) % 3] = position, position + 1
        rows.append((row_id, *keys))
    isolated_rows = [
        (600, None, None, None),
        (601, None, None, None),
        (602, None, 0, None),
    ]
    return table(rows + isolated_rows, "id BIGINT, a INT, b INT, c INT")


def test_long_chain_forms_single_cluster(chain):
    expected = [(row_id, 0, 600) for row_id in range(600)] + [
        (n, n, 1) for n in (600, 601, 602)
    ]
    assert_same_rows(
        cluster_by_any_key(chain, "id", ["a", "b", "c"], max_passes=14), expected
    )


def test_clustering_raises_when_not_converged(chain):
    with pytest.raises(NotConvergedError):
        cluster_by_any_key(chain, "id", ["a", "b", "c"], max_passes=2)


def reference_resolve_redirects(redirect_map):
    for start in redirect_map:
        path = [start]
        while path[-1] in redirect_map and len(path) <= len(redirect_map) + 1:
            path.append(redirect_map[path[-1]])
        has_cycle = path[-1] in redirect_map
        yield (
            (start, None, None, True)
            if has_cycle
            else (start, path[-1], len(path) - 1, False)
        )


@pytest.mark.usefixtures("split_keys")
@pytest.mark.parametrize("broadcast_limit", [0, 10_000])
def test_redirects_resolve_to_final_target(table, monkeypatch, broadcast_limit):
    monkeypatch.setattr(redirects, "MAX_BROADCAST_POINTERS", broadcast_limit)
    redirect_map = {i: i + 1 for i in range(250)}
    redirect_map |= {source_id: 3 for source_id in range(1000, 1200)}
    redirect_map |= {2000 + i: 2000 + (i + 1) % 16 for i in range(16)}
    redirect_map |= {i: i + 1 for i in range(1990, 2000)}
    merges_df = table(
        [(*pair, 0) for pair in redirect_map.items()], "old BIGINT, new BIGINT, at INT"
    )
    resolved_df = redirects.resolve_redirects(merges_df, "old", "new", ["at"])
    assert_same_rows(resolved_df, reference_resolve_redirects(redirect_map))
