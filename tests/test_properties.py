"""Properties of the load: row order and exact repeated rows do not change the fact."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clubfunnel.plans.refresh import MonthlyLoad
from clubfunnel.schemas import MEASURES
from clubfunnel.sources import work_root
from tests import golden

TODAY = dt.date(2024, 2, 10)


def figures(spark, **tables):
    load = MonthlyLoad(spark, golden.build_sources(spark, **tables), work_root(spark))
    fact = load.run(TODAY, 77)
    return sorted((r["club_key"], r["month_start"], *[r[m] for m in MEASURES])
                  for r in fact.collect())


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), repeats=st.lists(st.integers(0, 11), max_size=4))
def test_order_and_repeats_do_not_matter(spark, seed, repeats):
    import random
    rng = random.Random(seed)
    attendance = golden.attendance_rows() + [golden.attendance_rows()[i] for i in repeats]
    invoices = golden.invoice_rows() + [golden.invoice_rows()[i % 5] for i in repeats]
    shuffled = {}
    for name, rows in (("attendance", attendance), ("pt_invoice", invoices),
                       ("agreement", golden.agreement_rows()),
                       ("agreement_party", golden.party_rows()),
                       ("appointment", golden.appointment_rows())):
        rows = list(rows)
        rng.shuffle(rows)
        shuffled[name] = rows
    assert figures(spark, **shuffled) == figures(spark)
