from __future__ import annotations

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from farelane.llm.components import components, local_components
from tests.llm.corpus import reference_connected_components


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_local_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(local_components(30, left, right))
    ) == reference_connected_components(range(30), edges)
