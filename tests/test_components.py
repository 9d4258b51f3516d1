"""Tests for connected components on worst-case graphs for convergence and skew."""

import random
from itertools import pairwise

from loadbay.operators.components import connected_components
from loadbay.sources.tables import create_local_df
from tests.support import rows


def test_finds_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    edges = [*pairwise(chain), *((5000, leaf) for leaf in range(2000, 2500))]
    components_df = connected_components(
        create_local_df(
            spark, [(max(edge), min(edge)) for edge in edges], "high long, low long"
        )
    )
    assert dict(rows(components_df)) == dict.fromkeys(
        range(1, 1000), 0
    ) | dict.fromkeys([*range(2001, 2500), 5000], 2000)
