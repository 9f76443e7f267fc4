"""Test that proposed corrections are minimal and resolve the violations when applied."""

from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matwarden.plans.audit.corrections import propose_status_corrections
from matwarden.plans.replacements.repair import repair_replacement_rules
from matwarden.policy import BLOCKED_STATUSES, FULL_PROFILE
from tests.made_up_data import write_tables
from tests.made_up_graphs import GRAPHS, compute_shortest_distances
from tests.support import (
    assert_same_rows,
    query,
    collect_rows,
    create_in_memory_source,
    query_spec_rows,
)

pytestmark = pytest.mark.side_by_side


def get_failing_materials(folder):
    rows = query_spec_rows(folder, "status_audit")
    return {
        row["material"] for row in rows if not all(row[f] for f in FULL_PROFILE.flags)
    } - {None}


def to_listing_tuple(row):
    return (
        row["material"],
        row["plant"],
        row["product_line"],
        *(row[c] or 0 for c in FULL_PROFILE.codes),
    )


def apply_edits(folder, edits, output_dir):
    table_names = ["statuses", "prices", "plant_matrix", "status_matrix"]
    tables = {name: pq.read_table(folder / f"{name}.parquet") for name in table_names}
    listing_updates = defaultdict(dict)
    price_updates = defaultdict(dict)
    for edit in edits:
        field = edit["field"]
        value = edit["proposed_value"]
        if field == "amount":
            price_updates[edit["material"]][field] = float(value or 1)
        else:
            listing_updates[to_listing_tuple(edit)][field] = (
                value if field == "plant" else int(value)
            )
    updated_rows = {
        "statuses": [
            row | listing_updates[to_listing_tuple(row)]
            for row in tables["statuses"].to_pylist()
        ],
        "prices": [
            row | price_updates[row["material"]] for row in tables["prices"].to_pylist()
        ],
    }
    for name, rows in updated_rows.items():
        tables[name] = pa.Table.from_pylist(rows, tables[name].schema)
    return write_tables(output_dir, tables)


def brute_force_min_edits(rows, status_rules):
    """Return the minimum number of edits for one material, or None if it cannot be fixed.

    Try every valid status code on every listing, with and without replacing a zero price.
    """
    rule_codes = {rule["cross_status"] for rule in status_rules}
    self_excluding_rules = [
        rule for rule in status_rules if rule["cross_status"] not in rule["codes"]
    ]
    valid_codes = rule_codes - {rule["cross_status"] for rule in self_excluding_rules}
    scenarios = (
        [(0, BLOCKED_STATUSES), (1, valid_codes)]
        if rows[0]["amount"] == 0
        else [(0, valid_codes)]
    )
    listings = {to_listing_tuple(row) for row in rows if row["allowed_plants"]}
    total_costs = []
    for price_edits, codes in scenarios:
        costs = [
            min(sum(c != code for c in listing[3:]) for code in codes)
            for listing in listings
        ]
        if rows[0]["is_plant_correct"]:
            total_costs.append(price_edits + sum(costs))
        else:
            total_costs += [price_edits + 1 + cost for cost in costs]
    return min(total_costs, default=None)


@pytest.mark.parametrize("data", ["awkward", "small"])
def test_status_corrections(spark, folders, data, tmp_path):
    folder = folders[data]
    proposal = propose_status_corrections(spark, folder).toArrow().to_pylist()
    edits = [
        row for row in proposal if row["plan"] == "cheapest" and not row["obstacle"]
    ]
    unfixable_materials = {row["material"] for row in proposal if row["obstacle"]}
    assert {row["material"] for row in proposal} == get_failing_materials(folder)
    assert (
        get_failing_materials(apply_edits(folder, edits, tmp_path))
        == unfixable_materials
    )
    unpriced_materials = {
        edit["material"] for edit in edits if edit["proposed_value"] is None
    }
    complete_edits = [
        edit for edit in edits if edit["material"] not in unpriced_materials
    ]
    complete_edits += [row for row in proposal if row["plan"] == "same_price"]
    assert all(edit["proposed_value"] is not None for edit in complete_edits)
    assert (
        get_failing_materials(apply_edits(folder, complete_edits, tmp_path / "ready"))
        == unfixable_materials
    )

    audit_by_material = defaultdict(list)
    rules = query_spec_rows(folder, "status_rules")
    for row in query_spec_rows(folder, "status_audit"):
        audit_by_material[row["material"]].append(row)
    listed_materials = {
        material for (material,) in query(folder, "SELECT material FROM statuses")
    }
    edit_counts = Counter(edit["material"] for edit in edits)
    assert all(
        edit["material_edits"] == edit_counts[edit["material"]] for edit in edits
    )
    for material in get_failing_materials(folder) & listed_materials:
        assert edit_counts.get(material) == brute_force_min_edits(
            audit_by_material[material], rules
        )


def assert_optimal_repair(rows, valid_edges):
    kept_edges = {(old, new) for old, new, _, decision, _ in rows if decision == "keep"}
    assert kept_edges <= valid_edges and len(dict(kept_edges)) == len(kept_edges)
    assert not any(
        node in descendants
        for node, descendants in compute_shortest_distances(kept_edges).items()
    )
    reachable = compute_shortest_distances(valid_edges)
    sink_components = {
        frozenset(nodes)
        for a, nodes in reachable.items()
        if all(a in reachable[b] for b in nodes)
    }
    assert len(kept_edges) == len(dict(valid_edges)) - len(
        sink_components - {frozenset()}
    )
    for old, new, _, decision, reason in rows:
        if (old, new) in valid_edges - kept_edges:
            assert reason == (
                "competing_target" if old in dict(kept_edges) else "breaks_cycle"
            )
        assert (decision == "keep") == (reason is None)


def test_repair_accounts_for_every_rule(spark, awkward):
    rows = collect_rows(repair_replacement_rules(spark, awkward))
    rules = query(awkward, "SELECT *, count(*) FROM replacements GROUP BY ALL")
    assert_same_rows([row[:3] for row in rows], rules)
    audited_materials = {
        row["material"] for row in query_spec_rows(awkward, "status_audit")
    } - {None}
    assert_optimal_repair(
        rows, {(a, b) for a, b, _ in rules if a != b and {a, b} <= audited_materials}
    )


def test_repair_breaks_cycles_and_prefers_materials_on_sale(spark):
    conflicting_edges = {
        ("old", "a blocked"),
        ("old", "z on sale"),
        ("b blocked", "y"),
        ("y", "b blocked"),
    }
    edges = GRAPHS["dense"] | conflicting_edges
    materials = {node for edge in edges for node in edge}
    source = create_in_memory_source(
        spark,
        replacements=list(edges),
        statuses=[
            (key, "p2", "L1", 0, 0, 75 if "blocked" in key else 51) for key in materials
        ],
        plant_matrix=[("L1", "x")],
        status_matrix=[],
        prices=[],
    )
    rows = collect_rows(repair_replacement_rules(spark, source))
    assert_optimal_repair(rows, {(old, new) for old, new in edges if old != new})
    kept_edges = {row[:2] for row in rows if row[3] == "keep"}
    assert kept_edges & conflicting_edges == {("old", "z on sale"), ("b blocked", "y")}
