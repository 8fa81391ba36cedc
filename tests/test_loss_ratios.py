"""Credibility, drivers of change and losing segments equal their reference SQL and keep their laws."""

from __future__ import annotations

import os

import pytest
from carekpi.plans import analyses
from carekpi.plans import loss_ratios_sql as sql
from tests.compare import assert_same_rows, duck_rows
from tests.conftest import sf_dir

CASES = [
    (analyses.credible_loss_ratio, sql.CREDIBLE_LOSS_RATIO_SQL),
    (analyses.loss_ratio_change_drivers, sql.LOSS_RATIO_CHANGE_DRIVERS_SQL),
    (analyses.deficit_segments, sql.DEFICIT_SEGMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, job, reference, folder):
    if not os.path.exists(sf_dir(folder)):
        pytest.skip("no such tables")
    cols, rows = duck_rows(reference, sf_dir(folder))
    assert rows
    assert_same_rows(job(spark, sf_dir(folder)), cols, rows, rel=1e-7)


def test_credibility_grows_with_revenue(spark, sf001):
    rows = sorted(analyses.credible_loss_ratio(spark, sf001).collect(), key=lambda r: r.total_revenue)
    assert all(0 <= r.credibility <= 1 for r in rows)
    assert all(a.credibility <= b.credibility for a, b in zip(rows, rows[1:], strict=False))


def test_effects_add_up(spark, sf001):
    rows = analyses.loss_ratio_change_drivers(spark, sf001).where("mix_effect IS NOT NULL").collect()
    assert rows
    for r in rows:
        change = r.loss_ratio_pct - r.previous_loss_ratio_pct
        assert r.mix_effect + r.price_effect + r.care_effect == pytest.approx(change, rel=1e-9, abs=1e-7)
