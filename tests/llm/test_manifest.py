"""The manifest against a tree built in plain Python. All documents are made up."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tremor.llm.manifest import BLOCK, dataset_manifest, fold, proof_hash, row_hash, witnesses

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(leaves):
    """Root, and for each leaf the hashes of its siblings, bottom up."""
    nodes, siblings = [(h, [i]) for i, h in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        parents = []
        for start in range(0, len(nodes), 3):
            run = nodes[start:start + 3]
            for own, (_, below) in enumerate(run):
                for i in below:
                    siblings[i] += "".join(h for j, (h, _) in enumerate(run) if j != own)
            parents.append((sha("".join(h for h, _ in run)), [i for _, below in run for i in below]))
        nodes = parents
    return nodes[0][0], siblings


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((row[0], leaf(row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [(sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))) for s in names]
    grown = [tree([h for _, h in leaves]) for leaves in trees]
    root, upper = tree([subroot for subroot, _ in grown])
    return sorted(((i, h, subroot, root, sha(own + above)) for leaves, (subroot, proofs), above in zip(trees, grown, upper)
                   for (i, h), own in zip(leaves, proofs)), key=str)


def found(manifest):
    return sorted(map(tuple, manifest.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("witness"))).collect()), key=str)


def test_roots_and_witnesses_equal_a_plain_tree(spark):
    rows = [(i, "large", "en", i, f"text {i}", "x") for i in range(BLOCK + 5)]  # two blocks, the second nearly empty
    rows += [(5, None, None, None, None, None), (6, None, "de", 0, "", None), (7, "", "fr", 3, "é\n😀", None), (None, "ö", "de", 1, "a", None)]
    rows += [(8, "twice", "en", 4, "same", None)] * 2 + [(8, "twice", "en", 4, "other", None), (9, "twice", "en", None, "long " * 50_000, None)]
    assert found(dataset_manifest(spark, spark.createDataFrame(rows, SCHEMA).repartition(5))) == expected(rows)


def test_only_changed_rows_fail_the_check(spark):
    rows = [(i, f"s{i % 4}", "en", 1, f"line\n{i}", None) for i in range(50)]
    changed = F.when(F.col("doc_id") % 7 == 0, F.lit("changed for the test")).otherwise(F.col("text"))
    presented = row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), changed)
    manifest = dataset_manifest(spark, spark.createDataFrame(rows, SCHEMA), presented)
    failed = manifest.filter(fold(F.col("presented"), F.col("witness")) != F.col("root"))
    assert sorted(r["doc_id"] for r in failed.collect()) == list(range(0, 50, 7))


def test_empty_table_and_single_row(spark):
    assert found(dataset_manifest(spark, spark.createDataFrame([], SCHEMA))) == []
    row = (1, "a", "en", 1, "x", None)
    assert found(dataset_manifest(spark, spark.createDataFrame([row], SCHEMA))) == [(1, leaf(row), leaf(row), leaf(row), sha(""))]


def test_a_lone_node_of_a_run_still_gets_a_parent():
    leaves = [sha(str(i)) for i in range(4)]
    assert witnesses(leaves, 2)[3] == "./" + sha("".join(leaves[:3])) + "."
