import random

from tests.tables import frame, sort_rows, values
from tidemark.operators.linkage import connected_components, find_linked_groups
from tidemark.sources.schemas import Field, TableSchema

FILE_LOGIN_SCHEMA = TableSchema(Field("file", "string"), Field("login", "string"))


def brute_force_components(edges):
    components = []
    for file, login in (edge for edge in edges if edge[0] is not None):
        merged = {("file", file), ("login", login)} - {("login", None)}
        merged = merged.union(
            *(component for component in components if component & merged)
        )
        components = [
            component for component in components if not component & merged
        ] + [merged]
    file_groups = [
        [name for kind, name in component if kind == "file"] for component in components
    ]
    return sort_rows(
        (file, min(group), len(group)) for group in file_groups for file in group
    )


def test_chains_hubs_and_isolated_nodes_match_brute_force(spark):
    rng = random.Random(7)
    chain = [f"chain{number}" for number in rng.sample(range(120), 120)]
    edges = [
        (file, f"step{index + offset}")
        for index, file in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(f"guest{number}", "guest") for number in range(80)] * 2
    edges += [(f"f{rng.randrange(60)}", f"u{rng.randrange(90)}") for _ in range(80)]
    edges += [("alone", None), ("also alone", None), (None, "guest"), (None, "step0")]
    edges += [("🎲", "wide"), ("～", "wide"), ("guest", "own")]
    groups_df = find_linked_groups(
        frame(spark, FILE_LOGIN_SCHEMA, edges), "file", "login"
    )
    assert values(groups_df) == brute_force_components(edges)


def test_graph_with_only_self_loops_has_no_components(spark):
    assert connected_components(
        spark.range(3).selectExpr("id AS node", "id AS other")
    ).isEmpty()
