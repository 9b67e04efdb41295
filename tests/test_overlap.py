"""Counts of signatures that contracts share, and the award roll-up, on rows that the tests build."""

import itertools
import random

import pytest

from spendlens.functions.keys import SIGNATURE
from spendlens.operators.awards import award_rollup
from spendlens.operators.overlap import signature_overlap
from tests.fixtures import actions_frame


@pytest.mark.parametrize("block", [1, 4, 64])
def test_shared_signatures_equal_brute_force(spark, block):
    draw = random.Random(4)
    served = {f"C{i}" if i % 2 else f"É{i}": {0, *draw.sample(range(1, 60), draw.randint(0, 20))} for i in range(25)}  # all serve 0
    rows = [(name, str(s), "1", *["FALSE"] * 5) for name, own in served.items() for s in own]
    rows += rows[:9] + [("C1", None, "1", *["FALSE"] * 5), ("C3", None, "1", *["FALSE"] * 5), (None, "0", "1", *["FALSE"] * 5)]
    matrix = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["contract_name", *SIGNATURE]))
    found = [tuple(r) for r in signature_overlap(matrix, block).collect()]
    assert sorted(found) == [(a, b, len(served[a] & served[b])) for a, b in itertools.combinations(sorted(served), 2)]


def test_a_row_counts_once_for_an_award_and_once_for_its_parent(spark):
    ids = [("GS35F1", None), ("GS35F1", "GS35F1"), ("GS35F1", "GS02K2"), (None, "GS02K2"), ("X1", "GS02K2"), ("X1", "GS02K2"),
           ("GS02K2", "X1"), ("gs35f1", "XGS35F1")]
    rows = [(i, "2015-01-01", None, None, None, "1", "1", "Y", str(10**i)) for i in range(len(ids))]
    frame = actions_frame(spark, rows).drop("reference_piid", "idv_ref_idv_piid")
    named = spark.createDataFrame([(i, *pair) for i, pair in enumerate(ids)], "action_id long, reference_piid string, idv_ref_idv_piid string")
    found = {r[0]: tuple(r)[1:] for r in award_rollup(frame.join(named, "action_id")).collect()}
    assert found == {"GS35F1": (3, 111, 0, 0, 0), "GS02K2": (1, 1_000_000, 2, 4, 111_100)}
