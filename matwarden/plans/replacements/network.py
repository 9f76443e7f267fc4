"""Graph analysis of the replacement rules: chains, cycles and connected components."""

from pyspark.sql import DataFrame, SparkSession

from matwarden.operators import graphs
from matwarden.operators.chains import Forest
from matwarden.operators.keyed import aggregate, distinct_keys, null_safe_join
from matwarden.plans.audit.materials import read_availability
from matwarden.plans.inputs import read_complete_rules
from matwarden.sources.scratch import materialize
from matwarden.sources.tables import Source, read_table


def read_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Read the distinct complete rules as a materialized (``source``, ``target``) edge list."""
    return materialize(read_complete_rules(spark, source).toDF("source", "target"))


def replacement_final_successor(spark: SparkSession, source: Source) -> DataFrame:
    """Map each old material to the end of its chain, following the smallest of several targets."""
    rules = read_table(spark, source, "replacements").filter(
        "old_material <> new_material"
    )
    parent_pointers = materialize(
        aggregate(rules.toDF("node", "target"), ["node"], parent="min(target)")
    )
    return parent_pointers.join(Forest(parent_pointers).walks, "node").selectExpr(
        "node AS old_material",
        "parent AS next_material",
        "if(is_cyclic, NULL, root) AS final_material",
        "int(if(is_cyclic, NULL, depth)) AS hops",
        "if(is_cyclic, 'cycle', 'resolved') AS outcome",
    )


def replacement_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find the materials on a replacement cycle, grouped by strongly connected component."""
    members = materialize(graphs.cyclic_components(read_edges(spark, source)))
    return _describe_components(members, cycle_id="min(node)", cycle_size="count(*)")


def replacement_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group linked materials into families (weakly connected components) for joint review."""
    edges = read_edges(spark, source)
    replaced = edges.filter("source <> target").selectExpr(
        "source AS node", "true AS is_replaced"
    )
    members = graphs.connected_components(edges).join(
        replaced.distinct(), "node", "left"
    )
    return _describe_components(
        materialize(members),
        family_id="min(node)",
        family_size="count(*)",
        end_materials="count_if(is_replaced IS NULL)",
    )


def nearest_active_successor(spark: SparkSession, source: Source) -> DataFrame:
    """Find each replaced material's nearest successor on sale, skipping blocked or unknown ones."""
    on_sale = read_availability(spark, source, described=False).filter("is_on_sale")
    edges = read_edges(spark, source)
    nearest = graphs.find_nearest_goals(
        edges, materialize(on_sale.selectExpr("material AS node"))
    )
    return (
        distinct_keys(edges, ["source"])
        .join(nearest, "source", "left")
        .selectExpr("source AS old_material", "goal AS successor", "int(hops) AS hops")
    )


def replacement_dependents(spark: SparkSession, source: Source) -> DataFrame:
    """Count the direct and transitive predecessors of each material."""
    edges = read_edges(spark, source).filter("source <> target")
    in_degrees = aggregate(
        edges.selectExpr("target AS node"), ["node"], direct_dependents="count(*)"
    )
    return in_degrees.join(graphs.count_upstream_nodes(edges), "node").selectExpr(
        "node AS material",
        "direct_dependents",
        "upstream AS all_dependents",
        "int(max_hops) AS max_hops",
    )


def _describe_components(members: DataFrame, **measures: str) -> DataFrame:
    components = aggregate(members, ["component"], **measures)
    return null_safe_join(members, components, ["component"]).selectExpr(
        "node AS material", *measures
    )
