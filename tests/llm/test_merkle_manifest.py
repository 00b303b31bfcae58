from hashlib import sha256

import pytest

from routehouse.llm import merkle_manifest
from routehouse.llm.merkle_manifest import FIELDS, build_manifest, fold, prove_rows

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received long, tree string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


def expected_root(rows):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    subroots = []
    for lang in sorted(trees, key=lambda x: (x is not None, (x or "").encode())):
        ordered = sorted(trees[lang], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroots.append(tree_root([leaf(r) for r in ordered]))
    return tree_root(subroots)


@pytest.mark.parametrize("levels", [1, 2, 10])
def test_roots_proofs_and_tampering(spark, levels):
    rows = [(k, f"s{k % 3}", ["de", "en", None, "é", ""][min(4, k % 7)], k if k % 5 else None, f"text ü {k}") for k in range(45)]
    rows += [(7, "s", "one", 1, None), (None, None, None, None, None), rows[3], rows[3]]
    # Every fourth count was changed on the way; unknown ones stay unknown.
    sent = [(*r, r[3] + 1 if r[3] is not None and k % 4 == 0 else r[3], "clash", 5) for k, r in enumerate(rows)]
    manifest = build_manifest(spark.createDataFrame(sent, SCHEMA), {"n_chars": "received"}, levels)
    assert manifest.root == expected_root(rows)
    found = prove_rows(manifest).collect()
    assert sorted(r.leaf for r in found) == sorted(map(leaf, rows))
    assert all(fold(r.leaf, r.proof) == r.root == manifest.root for r in found)
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert sum(not r.verified for r in found) == sum(r[3] != r[5] for r in sent)
    some = prove_rows(manifest, manifest.leaves.where("doc_id % 10 = 3")).collect()
    assert {(r.leaf, tuple(r.proof)) for r in some} == {(r.leaf, tuple(r.proof)) for r in found if r.doc_id is not None and r.doc_id % 10 == 3}


def test_one_row_is_its_own_root(spark):
    row = (1, "s", "en", 3, "abc")
    found = prove_rows(build_manifest(spark.createDataFrame([row], ", ".join(SCHEMA.split(", ")[:5])))).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof, r.verified) for r in found] == [(leaf(row),) * 3 + ([], True)]


def test_empty_table(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA).select(*FIELDS))
    assert manifest.root is None and prove_rows(manifest).collect() == []


def test_an_altered_record_is_noticed():
    children = ["a", "b", "c"]
    right = tree_root(children)
    assert len(merkle_manifest._levels(right, children, 10)) == 2
    with pytest.raises(ValueError):
        merkle_manifest._levels(right, ["a", "x", "c"], 10)
