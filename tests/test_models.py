"""Model jobs on seeded series with known structure."""

import numpy as np
import pytest
import pandas as pd
from panelcast.operators.profile import gaussian_kde_grid


def month_ends(n, start="2000-01-31"):
    return [d.date() for d in pd.date_range(start, periods=n, freq="ME")]


def made_up_series(seed, n=60):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 2)).cumsum(axis=0)
    return rng.normal(size=n).cumsum() + x @ [0.5, -0.2] + 3 * np.sin(np.arange(n) * np.pi / 2), x


def test_constant_group_has_no_density():
    assert gaussian_kde_grid(np.full(7, 0.1)) is None
