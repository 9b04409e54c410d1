"""Tests for parsing query plan JSON, including deeply nested and malformed documents."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from forumlake.functions import json_trees
from forumlake.functions.text import format_size
from forumlake.operators.plan_logs import flatten_plans, detect_plan_shape_changes
from tests.support import collect_multiset, make_df


def make_plan_nodes_df(spark, *plans):
    return flatten_plans(make_df(spark, "id int, plan string", enumerate(plans)))


@pytest.mark.parametrize("depth", [1_000, 6_000])
def test_flattens_deeply_nested_plan(spark, depth):
    plan = (
        '[{"Plan": '
        + '{"Plans": [' * depth
        + '{"Node Type": "Sort"}'
        + "]}" * depth
        + "}]"
    )
    nodes_df = make_plan_nodes_df(spark, plan)
    assert nodes_df.count() == depth + 1
    leaf = nodes_df.where("child_count = 0").first()
    assert (leaf.node_level, leaf.node_type, leaf.node_path) == (
        depth,
        "Sort",
        "0" + ".0" * depth,
    )


def test_iterative_decoder_matches_json_loads():
    def try_decode(decode, text):
        try:
            return decode(text)
        except ValueError:
            return ValueError

    rng = Random(0)
    tokens = [*"[[]]{},,: \n1", '"a"', '"a":', "-2.5e1", "null", "{}", '{"b": [1]}']
    for _ in range(30_000):
        text = "".join(rng.choices(tokens, k=rng.randint(0, 7)))
        assert try_decode(json_trees._decode_iteratively, text) == try_decode(
            json.loads, text
        ), text


def test_plan_shape_depends_only_on_order_structure_and_node_types(spark):
    def make_node(node_type, *children, **fields):
        return {**fields, "Node Type": node_type, "Plans": children}

    a, b = make_node("A"), make_node("b")
    trees = [
        make_node("J", a, b),
        make_node("J", a, b, Cost=1),
        make_node("J", b, a),
        make_node("J", make_node("b", a)),
    ]
    trees += [make_node(None, b, b, make_node("Z"))]
    records = [
        (n, f"G{n}", json.dumps([{"Plan": tree}])) for n, tree in enumerate(trees)
    ]
    records += [(-1, "G1", records[4][2]), (9, "G1", "[]")]
    plans_df = make_df(spark, "id int, grouping string, plan string", records)
    single_run_cols = {"runid": F.lit(1), "plan_type": F.lit("estimated")}
    changes_df = detect_plan_shape_changes(plans_df.withColumns(single_run_cols))
    assert [row[2:] for row in sorted(changes_df.collect())] == [
        (0, 3, None, None, None, None),
        (1, 3, "G0", False, "", ""),
        (2, 3, "G1", True, "", ""),
        (3, 3, "G2", True, "", ""),
        (4, 4, "G3", True, "?,Z,b", "A,J"),
    ]


def test_malformed_documents_produce_no_nodes(spark):
    # Synthetic, deliberately malformed documents.
    valid = '[{"Plan": {}}]'
    malformed = [
        None,
        "",
        "[]",
        "null",
        "[1]",
        '{"Plan": {}}',
        valid[:-1],
        valid + "x",
        "[" * 10**5,
    ]
    malformed += [
        json.dumps([{"Plan": {"Total Cost": float(value)}}])
        for value in ("nan", "-inf")
    ]
    assert collect_multiset(
        make_plan_nodes_df(spark, valid, *malformed), "plan_id"
    ) == {(0,): 1}


def test_path_indexes_count_non_node_elements(spark):
    plan = json.dumps([{}, {"Plan": None}, {"Plan": {"Plans": [7, {"Plans": "none"}]}}])
    assert set(
        collect_multiset(
            make_plan_nodes_df(spark, plan), "node_path", "parent_path", "child_count"
        )
    ) == {
        ("2", None, 2),
        ("2.1", "2", 0),
    }


def test_mistyped_or_out_of_range_values_are_null(spark):
    invalid_node = {
        "Node Type": ["Sort"],
        "Plan Rows": 2**70,
        "Plan Width": True,
        "Total Cost": 10**400,
    }
    valid_node = {
        "Node Type": "Sort",
        "Plan Rows": 1e3,
        "Plan Width": 2**63 - 1,
        "Total Cost": 3,
    }
    nodes_df = make_plan_nodes_df(
        spark, json.dumps([{"Plan": invalid_node}, {"Plan": valid_node}])
    )
    assert set(
        collect_multiset(nodes_df, "node_type", "plan_rows", "plan_width", "total_cost")
    ) == {
        (None, None, None, None),
        ("Sort", 1000, 2**63 - 1, 3.0),
    }


def test_format_size_switches_unit_when_rounded_value_reaches_10240(spark):
    expected = {
        None: None,
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10 * 1024 + 512: "11 kB",
        10239 * 1024 + 511: "10239 kB",
        10239 * 1024 + 512: "10 MB",
        64 * 1024**2: "64 MB",
        2**63 - 1: "8388608 TB",
    }
    sizes_df = make_df(spark, "size bigint", [(size,) for size in expected])
    assert (
        dict(sizes_df.select("size", format_size(F.col("size"))).collect()) == expected
    )
