"""Payout shares against SQL on the small tables."""

import pytest

from starmart import jobs
from starmart.plans import payouts

from tests.helpers import duck


def test_payout_shares_match_sql(spark, small_dir):
    got = {(r["month"], r["artist_id"]): tuple(r)[2:] for r in jobs.artist_payout_shares(spark, small_dir).collect()}
    expected = {tuple(r)[:2]: tuple(r)[2:] for r in duck(small_dir, payouts.ARTIST_PAYOUT_SHARES_SQL)}
    assert got.keys() == expected.keys() and len(got) > 1
    assert all(got[k][:2] == expected[k][:2] and got[k][2] == pytest.approx(expected[k][2]) for k in got)
