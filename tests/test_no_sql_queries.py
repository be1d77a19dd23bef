"""Queries without reference SQL, checked against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import os

from regimeframe.operators import briefings, prepare
from regimeframe.plans import briefing, matrix


def test_approximate_median_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    enriched, features = matrix.matrix_inputs(spark, root)
    kept = prepare.kept_rows(enriched, features)
    approx = {r.feature: (r.median_approx, r.n_missing) for r in prepare.approx_medians(kept, features).collect()}
    rows = kept.select(*features).collect()
    for f in features:
        values = sorted(r[f] for r in rows if r[f] is not None)
        n = len(values)
        target = math.ceil(n / 2)
        got, missing = approx[f]
        assert missing == len(rows) - n
        ranks = [i + 1 for i, v in enumerate(values) if v == got]
        assert ranks, f"{f}: {got} is not one of the values"
        assert min(abs(r - target) for r in ranks) <= 0.001 * n, f


def digest_client():
    def reply(prompt):
        digest = hashlib.sha1(prompt.encode("utf-8")).hexdigest()
        if digest[0] in "01":
            raise ValueError("refused")
        return f"\n {digest} \t"

    return reply


def test_generate_text_matches_direct_calls(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    prompts = briefing.build_prompts(spark, root)
    got = {r.entity_id: (r.text, r.error) for r in briefings.generate_text(prompts, digest_client, partitions=3).collect()}
    client = digest_client()
    expected = {}
    for r in prompts.collect():
        try:
            expected[r.entity_id] = (client(r.prompt).strip(), None)
        except ValueError as exc:
            expected[r.entity_id] = (None, f"ValueError: {exc}")
    assert got == expected and got
