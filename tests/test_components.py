"""Connected components on long chains and hubs."""

import random

from plantrack.operators.graph import connected_case_groups


def test_scrambled_chain_and_shared_claim(spark):
    ids = random.Random(1).sample(range(-2000, 8000), 5000)
    chain = [(case, claim) for k, case in enumerate(ids) for claim in (k, k + 1)]
    hub = [(10_000 + k, -1) for k in range(3000)]
    alone = [(20_000, None), (None, 5)]
    cases = spark.createDataFrame(chain + hub + alone, "case_id long, claim_no long")
    got = {r.case_id: (r.group_id, r.group_size) for r in connected_case_groups([cases]).collect()}
    want = {i: (min(ids), 5000) for i in ids} | {c: (10_000, 3000) for c, _ in hub} | {20_000: (20_000, 1)}
    assert got == want
