"""Test the population stability index (PSI) against a full-sort reference, using synthetic rows."""

import numpy as np
import pandas as pd
import pytest

from tests.helpers import rows
from wearcast.operators import drift


@pytest.mark.parametrize("n_bands", [1, 40])
def test_psi_is_exact_regardless_of_band_count(spark, monkeypatch, n_bands):
    monkeypatch.setattr(drift, "_N_BANDS", n_bands)
    rng = np.random.default_rng(3)
    tied_values = rng.choice(
        [-np.inf, -0.0, 0.0, 1.0, np.nan, np.inf],
        900,
        p=[0.02, 0.3, 0.3, 0.2, 0.16, 0.02],
    )
    input_pdf = pd.DataFrame(
        {
            "rising": rng.normal(np.arange(900) / 900),
            "tied": tied_values,
            "dead": np.nan,
        }
    )
    baseline_pdf = input_pdf[:701]
    recent_pdf = input_pdf[701:]

    def compute_expected_row(column: str) -> tuple:
        baseline_values = np.sort(baseline_pdf[column].dropna())
        edges = (
            baseline_values[(np.arange(1, 10) * len(baseline_values) + 9) // 10 - 1]
            if len(baseline_values)
            else []
        )
        bin_indices = (
            np.where(pdf[column].isna(), 10, np.searchsorted(edges, pdf[column]))
            for pdf in (baseline_pdf, recent_pdf)
        )
        baseline_dist, recent_dist = (
            np.maximum(np.bincount(indices, minlength=11) / len(indices), 1e-4)
            for indices in bin_indices
        )
        return (
            column,
            len(baseline_values),
            recent_pdf[column].count(),
            pytest.approx(
                (
                    (recent_dist - baseline_dist) * np.log(recent_dist / baseline_dist)
                ).sum()
            ),
        )

    psi_df = drift.compute_psi(
        *(spark.createDataFrame(pdf).coalesce(2) for pdf in (baseline_pdf, recent_pdf)),
        list(input_pdf)
    )
    assert rows(psi_df) == [
        compute_expected_row(column) for column in sorted(input_pdf)
    ]
