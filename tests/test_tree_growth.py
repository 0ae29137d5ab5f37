"""Test that histogram-based trees match a brute-force split search over the raw rows."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.models.tree_growth import CRITERIA, Histogram, grow_tree
from tests.brute_force import SEASONAL_FEATURES, tree_predictions

ROWS = st.lists(st.tuples(*[st.integers(0, 4)] * 4), min_size=1, max_size=50)


@settings(max_examples=200, deadline=None, database=None)
@given(rows=ROWS, depth=st.integers(0, 5), criterion=st.sampled_from(CRITERIA))
def test_each_row_maps_to_one_leaf_with_expected_prediction(rows, depth, criterion):
    rows = pd.DataFrame(rows, columns=[*SEASONAL_FEATURES, "rent_count"])
    entries = rows.value_counts().reset_index().to_numpy(float)
    histogram = Histogram(entries[:, :3], entries[:, 3], entries[:, 4])
    leaves = [node for node in grow_tree(histogram, depth, criterion) if node.is_leaf]

    x = rows[SEASONAL_FEATURES].to_numpy()
    leaf_masks = np.array(
        [~((x <= leaf.low) | (x > leaf.high)).any(axis=1) for leaf in leaves]
    )
    assert (leaf_masks.sum(axis=0) == 1).all()
    assert leaf_masks.sum(axis=1).tolist() == [leaf.rows for leaf in leaves]
    predicted = [leaf.value for leaf in leaves] @ leaf_masks
    assert predicted == pytest.approx(tree_predictions(rows, rows, depth, criterion))
