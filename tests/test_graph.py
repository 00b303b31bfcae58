"""Shared-address customer groups against a plain union-find over the same pairs."""

from routehouse.operators.components import connected_components
from routehouse.plans import graph


def union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_address = {}
    for user, address in pairs:
        find(user)
        if address in by_address:
            a, b = find(user), find(by_address[address])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_address[address] = user
    members = {}
    for user in parent:
        members.setdefault(find(user), []).append(user)
    out = []
    for users in members.values():
        if len(users) >= 2:
            out += [(u, min(users), len(users)) for u in users]
    return sorted(out)


def test_groups_match_union_find(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    pairs = [(r.user_id, r.address) for r in graph.user_address_edges(spark, folder).collect()]
    got = sorted((r.user_id, r.group_id, r.group_size) for r in graph.shared_address_groups(spark, folder).collect())
    assert got == union_find_groups(pairs)


def test_long_chains_and_hubs_join_transitively(spark):
    # Made-up links: a chain of 300, a hub with 50 neighbours, a self-link and a null end.
    chain = [(f"u{k:03d}", f"u{k + 1:03d}") for k in range(300)]
    hub = [("v0", f"v{k:02d}x") for k in range(50)]
    edges = spark.createDataFrame(chain + hub + [("w", "w"), ("w", None)], "a string, b string")
    groups = {r.node: r.component for r in connected_components(edges).collect()}
    assert groups == {f"u{k:03d}": "u000" for k in range(301)} | {"v0": "v0"} | {f"v{k:02d}x": "v0" for k in range(50)}
