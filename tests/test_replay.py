"""A chain of loads computed in one plan equals the same loads run one by one."""

import datetime as dt
from decimal import Decimal

from clubfunnel.plans.refresh import MonthlyLoad
from clubfunnel.plans.replay import Run
from clubfunnel.schemas import FACT_COLUMNS
from clubfunnel.sources import work_root
from tests import golden

RUNS = [Run(dt.date(2024, 2, 10), 101), Run(dt.date(2024, 3, 10), 102),
        Run(dt.date(2024, 4, 10), 103), Run(dt.date(2024, 5, 10), 104)]


def backdated_sources(spark):
    # Made-up sales sold after a later-starting agreement of the same member: A21 becomes the
    # predecessor of A3 (creating a renewal), A22 that of A9 (removing one).
    agreements = golden.agreement_rows() + [
        (21, "A21", 1, 1, 20240320, 20231215, 20240131, 0, None, None, dt.datetime(2024, 3, 20)),
        (22, "A22", 1, 1, 20240305, 20230801, 20231101, 0, None, None, dt.datetime(2024, 3, 5)),
    ]
    parties = golden.party_rows() + [
        (21, 21, 11, 1, Decimal("100.00"), "Buyer"),
        (22, 22, 14, 3, Decimal("100.00"), "Buyer"),
    ]
    invoices = golden.invoice_rows() + [
        (21, "A22", 3, "cancellation ", 1, Decimal("0.00"), dt.datetime(2023, 8, 2), "x",
         dt.datetime(2024, 3, 6)),
    ]
    return golden.build_sources(spark, agreement=agreements, agreement_party=parties,
                                pt_invoice=invoices)


def snapshot(load, version):
    return sorted(tuple(r) for r in load.fact.read(version).select(*FACT_COLUMNS).collect())


def test_replay_matches_sequential_runs(spark):
    sources = backdated_sources(spark)
    chained = MonthlyLoad(spark, sources, work_root(spark))
    chained.run_many(RUNS)
    one_by_one = MonthlyLoad(spark, sources, work_root(spark))
    for r in RUNS:
        one_by_one.run_sequential(r.today, r.run_key)
    assert chained.fact_version == one_by_one.fact_version == len(RUNS)
    for v in range(1, len(RUNS) + 1):
        assert snapshot(chained, v) == snapshot(one_by_one, v), f"version {v}"
    final = {(r["club_key"], r["month_start"]): r["renewed"]
             for r in chained.served_fact().collect()}
    # A3 turns into a renewal once A21 is sold; A9's group vanishes and keeps its last value.
    assert final[(1, dt.date(2024, 1, 1))] == 3
    assert final[(3, dt.date(2024, 1, 1))] == 1
